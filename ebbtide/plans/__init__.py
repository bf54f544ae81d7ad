"""Jobs composed from operators: features, drift, scoring, training, reports."""
