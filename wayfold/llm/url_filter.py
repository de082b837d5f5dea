"""URL allowlist and blocklist rules on host and path, applied without joining or shuffling pages.

A URL's lookup keys combine its host and each parent domain with each path prefix, limited to the
label counts and path lengths found in the rules. A Bloom filter cascade over all page keys
determines exactly which keys are rules, and a second cascade over the rules determines which block.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from wayfold.llm.bloom_cascade import BloomCascade
from wayfold.llm.corpus import unpack_struct
from wayfold.llm.expressions import let, long_array

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small (``verdict``, ``host``, ``path``) DataFrame. Read long lists from files."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, with ties broken by the longer host; a rule listed with both verdicts
    blocks. If nothing matches, the rule is null and the verdict is ``default``. Hosts are
    ASCII-lowercased and keep any port. A URL that is null or lacks ``://`` has an empty host and
    path. Existing columns with the output names are overwritten.

    A rule's null path is treated as empty, so it matches every path. Rules without a host or a
    valid verdict are ignored. ``pages`` is read twice and must return the same URLs both times.
    Empty input produces no rows.
    """
    rules = _prepare_rules(rules)
    label_counts, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    domains = array(*(substring_index("host", ".", -count) for count in label_counts))
    lengths = F.filter(
        long_array(path_lengths), lambda length: length <= F.length("path")
    )
    keys = flatten(
        transform(
            array_distinct(domains.cast("array<string>")),
            lambda domain: transform(
                lengths, lambda n: concat(domain, left("path", n))
            ),
        )
    )

    parsed_pages = unpack_struct(pages, _parse_host_and_path(coalesce("url", lit(""))))
    max_keys = pages.count() * len(label_counts) * len(path_lengths)
    rule_filter = BloomCascade.of(
        rules, parsed_pages.select(explode(keys).alias("key")), max_keys
    )
    block_filter = BloomCascade.of(
        rules.filter(col("verdict") == BLOCK), rules, rules.count()
    )

    def resolve_verdict(rule: Column) -> Column:
        verdict = when(rule.isNull(), default).when(block_filter.contains(rule), BLOCK)
        return struct(rule.alias("rule"), verdict.otherwise(ALLOW).alias("verdict"))

    matches = F.filter(keys, lambda key: rule_filter.contains(key))
    return unpack_struct(
        parsed_pages,
        let(array_max(transform(matches, _precedence))["key"], resolve_verdict),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, normalized, with a ``key`` whose path starts at the first slash."""
    return (
        rules.select(
            "verdict",
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter((col("host") != "") & ~col("host").contains("/"))
        .filter((col("path") == "") | col("path").startswith("/"))
        .withColumn("key", concat("host", "path"))
    )


def _parse_host_and_path(url: Column) -> Column:
    return struct(
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _precedence(key: Column) -> Column:
    host = substring_index(key, "/", 1)
    return struct(
        F.length(key).alias("length"), F.length(host).alias("host"), key.alias("key")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
