"""Quality filters for documents that are too short, repetitive, or outliers within their language and source.

Implemented with built-in DataFrame functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from foresift.functions import evaluate_once
from foresift.llm.documents import WORD_PATTERN, document_id, sanitized_text
from foresift.llm.robust_covariance import chi_square_cutoff, with_robust_distances
from foresift.operators.skew import with_group_aggregates
from foresift.sources.workspace import store

WINDOW_WORDS = 5
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Feature name -> (SQL expression, scale). The log or square root makes the distribution roughly symmetric, and the
# scale is the amount of variation expected in ordinary prose.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.04),
    "capital_share": ("sqrt(n_capitals / word_chars)", 0.05),
    "non_letter_share": ("sqrt(n_non_letters / word_chars)", 0.06),
    "dup_line_share": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeat_share": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_from_sorted(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(entries, i - 1).window) | (
                entry.window == get(entries, i + 1).window
            )

        return evaluate_once(
            sort_array(F.filter(entries, is_duplicate).start), count_covered_words
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeat = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeat, evaluate_once(sort_array(indexed), count_from_sorted)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def text_counts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` plus counts computed over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts characters in words, ``n_symbols`` occurrences of ``#*$%&|<>``, ``n_lines`` non-blank lines,
    ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` words covered by repeated 5-grams.
    """
    column_names = docs.select(*columns).columns
    tokenized = docs.select(*columns, sanitized_text()).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(r"[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    return tokenized.select(
        *column_names,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    alpha: float = 1e-4,
    prior_size: float = 10.0,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the robust ``distance`` for each row.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them
    are in repeated n-grams. Every other document gets a Mahalanobis distance over ``STATISTICS`` within its ``lang``
    and ``source`` (null is treated as a regular value), and is rejected if the tail probability of that distance under
    a normal distribution is below ``alpha``. Duplicate rows each contribute to the estimates.

    Estimates from small groups are unreliable, so the source-level distance is shrunk towards the language-level one,
    which is in turn shrunk towards the corpus-level one. A group of ``prior_size`` documents is weighted equally with
    its parent level, and the parent's weight decays with the square of the group size.
    """
    counts = text_counts(
        docs, document_id(), *(col(name).cast("string") for name in ("lang", "source"))
    )
    fails = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    flagged = store(counts.withColumn("row", monotonically_increasing_id())).withColumn(
        "base_failed", F.expr(fails)
    )
    points = flagged.filter("NOT base_failed").selectExpr(
        "row",
        "posexplode(array('[]', to_json(array(lang)), to_json(array(lang, source)))) AS (depth, cohort)",
        *(f"{expr} / {scale}D AS {name}" for name, (expr, scale) in STATISTICS.items()),
    )
    weight = 1 / (1 + (prior_size / F.count("*")) ** 2)
    scored = with_robust_distances(
        store(with_group_aggregates(points, ["cohort"], trust=weight)), list(STATISTICS)
    )
    shrunk_distance = F.max(when(col("depth") == 0, col("distance")))
    for depth in (1, 2):
        level_weight, distance = (
            F.max(when(col("depth") == depth, col(name)))
            for name in ("trust", "distance")
        )
        shrunk_distance = level_weight * distance + (1 - level_weight) * shrunk_distance
    is_inlier = coalesce(
        col("distance") <= chi_square_cutoff(alpha, len(STATISTICS)) ** 0.5, lit(False)
    )
    return flagged.join(
        scored.groupBy("row").agg(shrunk_distance.alias("distance")), "row", "left"
    ).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", is_inlier.alias("kept"), "distance"
    )
