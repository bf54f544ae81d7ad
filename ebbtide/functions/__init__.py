"""Column functions: payload parsing, derived features, encodings, tiers."""
