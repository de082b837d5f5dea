"""Argmax aggregates. Partial aggregation before the shuffle keeps skewed groups cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, negative, struct, when


def top_value(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by smallest value."""
    sort_key = struct(negative(weight_col).alias("rank"), value_col)
    return F.min(when(isnotnull(value_col), sort_key))[value_col]
