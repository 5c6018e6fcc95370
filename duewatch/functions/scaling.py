"""Feature scaling that limits the influence of outliers on a model."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def signed_log_scale(value: Column) -> Column:
    """Apply a signed log1p transform: roughly linear near 0 and logarithmic far from 0."""
    return F.signum(value) * F.log1p(F.abs(value))
