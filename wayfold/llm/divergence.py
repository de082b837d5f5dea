"""Term distribution divergence between a language's sources, and each source's distinctive terms.

The metric is triangular discrimination (Topsøe, 2000): the sum of (p - q)² / (p + q) over all
terms. The relative frequencies p and q are smoothed and scaled to integers, so results are exact.

The source-term matrix is sparse, so each pair starts from a baseline that assumes every term is
absent from both sources. Corrections are then added only for the postings that exist.
"""

import dataclasses
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_values,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from wayfold.llm.expressions import integer_divide
from wayfold.llm.term_index import term_frequencies
from wayfold.session import spread
from wayfold.sources.scratch import materialize

# Fixed-point scale: the shares of all terms sum to approximately this value.
SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_TERMS_PER_STEP = 2048
_CELL_KEYS = ["lang", "shard", "low_panel", "high_panel"]
_CORRECTION_SCHEMA = (
    "lang string, source string, other string, unused bigint, correction bigint"
)


@dataclasses.dataclass(frozen=True)
class SourceAudit:
    """The retained ``terms`` of each language, with totals for ``sources`` and ``langs``.

    Both totals include ``n_tokens`` (occurrences of retained terms) and the language's ``n_terms``.
    """

    terms: DataFrame
    sources: DataFrame
    langs: DataFrame

    def distances(
        self, panel_sources: int = 256, cell_postings: int = 50_000
    ) -> DataFrame:
        """Return the ``value`` and ``rank`` of each (``source``, ``other``) pair per ``lang``.

        Ranks by descending distance, then name. If no terms are retained, all values are 0.

        A task processes one cell at a time: about ``cell_postings`` postings from two panels (hash
        buckets) of about ``panel_sources`` sources each. Neither setting affects the results.
        """
        n_panels = ceil(col("n_sources") / panel_sources)
        n_shards = ceil(col("n_postings") / ceil(n_panels / 2) / cell_postings)
        layouts = self.langs.select(
            "lang",
            n_panels.alias("n_panels"),
            greatest(n_shards, lit(1)).alias("n_shards"),
        )
        postings = self._postings().join(layouts, "lang")
        postings = postings.withColumn("shard", pmod(xxhash64("term"), "n_shards"))
        sources = self.sources.join(layouts, "lang").withColumn(
            "shard", _explode_range("n_shards")
        )
        sources = sources.withColumn("p", _smoothed_share(lit(0)))

        cells = _group_by_cell(postings, "term", "p").cogroup(
            _group_by_cell(sources, "p", "panel")
        )
        pairs = (
            cells.applyInArrow(_compute_corrections, _CORRECTION_SCHEMA)
            .groupBy("lang", "source", "other", "unused")
            .agg(F.sum("correction").alias("correction"))
            .join(self.langs, "lang")
        )
        distance = (col("n_terms") * col("unused") + col("correction")).alias("value")
        return _with_rank(pairs.select("lang", "source", "other", distance), "other")

    def distinctive_terms(self, count: int = 10) -> DataFrame:
        """Return each source's ``count`` most overrepresented terms relative to its language.

        Columns: ``lang``, ``source``, ``term``, ``value`` and ``rank``. Ties sort by term bytes.
        """
        p, q = col("p"), col("q")
        score = integer_divide((p - q) * (p - q), p + q).alias("value")
        overrepresented = (
            self._postings().filter(p > q).select("lang", "source", "term", score)
        )
        return _with_rank(overrepresented, "term").filter(col("rank") <= count)

    def _postings(self) -> DataFrame:
        """Return each term's share in each source using it (``p``) and in its language (``q``)."""
        total = aggregate(
            map_values("counts"), lit(0).cast("long"), lambda acc, x: acc + x
        )
        terms = self.terms.join(self.langs, "lang").withColumn(
            "q", _smoothed_share(total)
        )
        return (
            terms.select(
                "lang", "term", "q", explode("counts").alias("source", "count")
            )
            .join(self.sources, ["lang", "source"])
            .select(
                "lang", "source", "term", "q", _smoothed_share(col("count")).alias("p")
            )
        )


def audit_sources(
    docs: DataFrame, min_docs: int = 10, **index_options: int
) -> SourceAudit:
    """Index each full ``text`` by ``lang`` and ``source``, treating nulls in all three as empty.

    A term is retained if it occurs in at least ``min_docs`` rows of its language. Duplicate rows
    count separately, sources with no terms are still included, and empty input yields empty
    reports. Other columns are ignored. Processing a text takes about 20 times its size in memory.
    """
    key_cols = [coalesce(name, lit("")).alias(name) for name in ("lang", "source")]
    return audit_term_frequencies(
        term_frequencies(docs, min_docs, **index_options), docs.select(*key_cols)
    )


def audit_term_frequencies(terms: DataFrame, groups: DataFrame) -> SourceAudit:
    """Audit materialized :func:`term_frequencies` for each ``lang`` and ``source`` in groups."""
    postings = terms.select(
        "lang", posexplode("counts").alias("place", "source", "count")
    )
    totals = materialize(
        postings.unionByName(groups, allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(
            zeroifnull(F.sum("count")).alias("n_tokens"),
            F.count("count").alias("n_postings"),
            count_if(col("place") == 0).alias("n_terms"),
        )
    )
    sums = (F.sum(name).alias(name) for name in ("n_tokens", "n_postings", "n_terms"))
    langs = materialize(
        totals.groupBy("lang").agg(*sums, F.count("*").alias("n_sources"))
    )
    sources = totals.drop("n_postings", "n_terms").join(
        langs.select("lang", "n_terms"), "lang"
    )
    return SourceAudit(terms, materialize(sources), langs)


def _smoothed_share(count: Column) -> Column:
    """Compute a term's smoothed share of ``n_tokens``, in decimal to avoid overflowing a long."""
    scaled = (count + PSEUDO_COUNT).cast("decimal(20, 0)") * SCALE
    total = greatest(col("n_tokens") + PSEUDO_COUNT * col("n_terms"), lit(1))
    return 1 + call_function("div", scaled, total)


def _with_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), tiebreak_col)
    return df.withColumn("rank", row_number().over(window))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _group_by_cell(df: DataFrame, *value_cols: str) -> GroupedData:
    """Replicate each row to every cell in its shard that includes its panel, and group by cell."""
    assigned = df.withColumn("panel", pmod(xxhash64("source"), "n_panels"))
    assigned = assigned.withColumn("beside", _explode_range("n_panels")).withColumns(
        {
            "low_panel": least("panel", "beside"),
            "high_panel": greatest("panel", "beside"),
        }
    )
    columns = (col(name).alias(name) for name in (*_CELL_KEYS, "source", *value_cols))
    return spread(assigned.select(*columns), *_CELL_KEYS).groupBy(*_CELL_KEYS)


def _compute_corrections(
    cell: tuple, postings: pa.Table, sources: pa.Table
) -> pa.Table:
    """Compute the per-term baseline and the correction for each pair of sources in a cell.

    ``unused`` is the contribution of a term absent from both sources. ``correction`` is the total
    adjustment to that baseline from the cell's terms that occur in either source.
    """
    lang, _, low_panel, high_panel = (key.as_py() for key in cell)
    absent_shares = sources["p"].to_numpy()
    baseline = _triangular_discrimination(absent_shares[:, None], absent_shares)
    corrections = np.zeros_like(baseline)

    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source_ids = pc.index_in(postings["source"], sources["source"]).to_numpy()
    order = np.argsort(term_ids)
    term_ids = term_ids[order]
    source_ids = source_ids[order]
    shares = postings["p"].to_numpy()[order]
    chunk_starts = np.flatnonzero(np.diff(term_ids // _TERMS_PER_STEP, prepend=-1))
    for start, stop in itertools.pairwise([*chunk_starts, len(term_ids)]):
        indices = term_ids[start:stop] % _TERMS_PER_STEP, source_ids[start:stop]
        p = np.tile(absent_shares, (_TERMS_PER_STEP, 1))
        is_present = np.zeros(p.shape, bool)
        p[indices], is_present[indices] = shares[start:stop], True
        for source, rows in enumerate(map(np.flatnonzero, is_present.T)):
            deltas = (
                _triangular_discrimination(p[rows, source, None], p[rows])
                - baseline[source]
            )
            # To avoid double counting, only the lower-indexed source corrects a shared term.
            deltas[:, :source][is_present[rows, :source]] = 0
            corrections[source] += deltas.sum(axis=0)

    panels = sources["panel"].to_numpy()
    pair_in_cell = panels[:, None] + panels == low_panel + high_panel
    left, right = np.nonzero(pair_in_cell & ~np.eye(len(panels), dtype=bool))
    return pa.table(
        {
            "lang": pa.repeat(lang, len(left)),
            "source": sources["source"].take(left),
            "other": sources["source"].take(right),
            "unused": baseline[left, right],
            "correction": (corrections + corrections.T)[left, right],
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
