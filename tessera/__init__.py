"""Spark-native feature engineering, training, scoring and evaluation for
card-fraud and taxi-trip tables."""

__version__ = "0.2.0"
