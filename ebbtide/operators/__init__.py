"""DataFrame operators: windows, cleaning, metrics, histograms, sampling, trees."""
