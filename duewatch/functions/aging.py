"""Aging buckets based on days past due."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bound of each bucket, in days past due; the last bucket is open-ended.
_BUCKET_MAX_DAYS = {"not_due": -1, "0_30": 30, "31_60": 60, "61_90": 90}
BUCKETS = (*_BUCKET_MAX_DAYS, "over_90")


def aging_bucket(due_date: Column, as_of_date: Column) -> Column:
    """Return the aging bucket of an unpaid invoice on `as_of_date`."""
    age_days = F.datediff(as_of_date, due_date)
    cases = [
        F.when(age_days <= max_days, name)
        for name, max_days in _BUCKET_MAX_DAYS.items()
    ]
    return F.coalesce(*cases, F.lit(BUCKETS[-1]))
