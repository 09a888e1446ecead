"""DataFrame-to-DataFrame operators: cleaning, features, splits, statistics,
training, scoring and metrics."""
