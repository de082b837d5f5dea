"""Per-document text quality statistics, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wayfold.llm.corpus import WORD_PATTERN, extract_words
from wayfold.llm.expressions import let

REPEAT_WORDS = 8

# Matching the leading whitespace is several times faster than using a lookbehind.
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"
# N-grams that differ in their first word, or at one of these offsets, need no full comparison.
_PROBE_OFFSETS = (2, 5, 7)


def text_counts(text: Column) -> Column:
    """Return a struct of counts as longs, all zero for an empty text.

    - ``n_words``, ``n_distinct_words``, ``n_letterless_words``: word counts.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters.
    - ``n_lines``: lines containing a word.
    - ``n_dup_lines``: those lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence.
    """
    padded_text = concat(lit(" "), text)

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless_words": regexp_count(padded_text, lit(_LETTERLESS_WORD)),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, "#*$%&|<>"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def text_ratios() -> dict[str, Column]:
    """Return the metrics available to quality rules, derived from :func:`text_counts` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "letterless_word_share": ratio("n_letterless_words", "n_words"),
        # The type-token ratio falls as good prose gets longer; this log ratio stays nearly flat.
        "vocabulary_richness": log1p("n_distinct_words") / log(col("n_words") + 2),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    n_ngrams = size(words) - REPEAT_WORDS + 1
    probe_hashes = transform(
        F.slice(words, 1, n_ngrams),
        lambda word, start: xxhash64(
            word, *(get(words, start + n) for n in _PROBE_OFFSETS)
        ),
    )
    ngrams = transform(
        sequence(lit(0), n_ngrams - 1),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WORDS))
        ),
    )
    # Fast path: most texts have no repeats, and checking hashes is cheaper than sorting n-grams.
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(probe_hashes)) == n_ngrams, 0)
        .otherwise(let(_find_repeat_starts(ngrams), _count_covered_words))
    )


def _find_repeat_starts(ngrams: Column) -> Column:
    def keep_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["run"] == get(sorted_ngrams, i - 1)["run"])
            | (entry["run"] == get(sorted_ngrams, i + 1)["run"]),
        )

    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("run"), start.alias("start"))
    )
    return sort_array(let(sort_array(indexed_ngrams), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WORDS))
    )
    return aggregate(covered_counts, lit(0), lambda acc, count: acc + count)
