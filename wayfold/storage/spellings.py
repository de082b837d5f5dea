"""Standardize transport mode spellings that differ only in case or accents."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count

from wayfold.functions.aggregates import top_value
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_table

_ACCENTS = re.compile("[\u0300-\u036f]")


def build_mode_spelling_map(activities: DataFrame) -> DataFrame:
    """Return each ``spelling`` with its ``n_activities`` and canonical form, ``unified_mode``.

    The canonical form is the mode's most frequent spelling, with ties broken by the lowest value.
    Spaces, punctuation and combining marks from other scripts still distinguish modes.
    """

    @arrow_udf("string")
    def normalize_spellings(spellings: pa.Array) -> pa.Array:
        decomposed = (
            unicodedata.normalize("NFD", text.lower()) for text in spellings.to_pylist()
        )
        return pa.array((_ACCENTS.sub("", text) for text in decomposed), pa.string())

    # Spark has no Unicode decomposition, so run a Python UDF once per distinct spelling.
    spelling_counts = (
        activities.groupBy(col("transportation_mode").alias("spelling"))
        .count()
        .dropna()
    )
    spellings = materialize(
        spelling_counts.withColumn("mode", normalize_spellings("spelling"))
    )
    canonical_spellings = spellings.groupBy("mode").agg(
        top_value("spelling", "count").alias("unified_mode")
    )
    return join_summary(spellings, canonical_spellings, "mode").select(
        "spelling", "unified_mode", col("count").alias("n_activities")
    )


def unify_mode_spellings(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the activities with one spelling per mode, so that analyses group its variants together.

    The table is published in the data folder ``target``, which may be ``data_dir`` itself. Returns
    the output of :func:`build_mode_spelling_map` plus ``n_mode_activities``, each mode's activity
    count after the update.
    """
    activities = read_table(spark, data_dir, "activities")
    mode = col("transportation_mode")
    spelling_map = materialize(build_mode_spelling_map(activities))
    joined = activities.join(spelling_map, mode == col("spelling"), "left")
    store = TableStore(spark, target or new_output_path(spark, "unified"))
    store.replace(
        "unify",
        {"activities": joined.withColumn("transportation_mode", col("unified_mode"))},
    )
    activities_by_mode = store.read("activities").groupBy(mode.alias("unified_mode"))
    mode_counts = activities_by_mode.agg(count("*").alias("n_mode_activities"))
    return spelling_map.join(mode_counts, "unified_mode").select(
        *spelling_map.columns, "n_mode_activities"
    )
