"""Logistic helpers: sigmoid, softplus, thresholding and residuals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """``1 / (1 + e^-margin)`` without overflow for large negative margins."""
    e = F.exp(-F.abs(margin))
    return F.when(margin >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def softplus(z: Column) -> Column:
    """``ln(1 + e^z)`` computed as ``max(z, 0) + log1p(e^-|z|)``."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def apply_threshold(p: Column, threshold: float = 0.5) -> Column:
    """1.0 when ``p > threshold`` (a probability exactly at it is negative), else 0.0."""
    return F.when(p > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def residual(label: Column, prediction: Column) -> Column:
    return label - prediction
