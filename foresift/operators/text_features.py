"""Text features: character n-gram TF-IDF, class-discriminative n-grams and aggregated sentence scores."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from foresift.functions import evaluate_once
from foresift.functions.arrays import array_sum
from foresift.functions.numeric import null_to_zero
from foresift.functions.text import (
    WHITE_SPACE,
    count_wordlist_matches,
    ngrams,
    split_sentences,
    tokens,
    words,
)
from foresift.operators.ranking import top_k_per_group
from foresift.operators.reshape import melt
from foresift.operators.skew import salted_join, shuffle_partitions
from foresift.sources.workspace import materialize

SentenceScorer = Callable[[Column], Column]


def character_tfidf(
    df: DataFrame, key_col: str, text_col: str, max_n: int, min_documents: int
) -> DataFrame:
    """Compute TF-IDF over n-grams of up to ``max_n`` characters.

    Returns one row per text and ``ngram``, with its document frequency (column ``df``) and L2-normalized ``weight``.
    """
    non_null = df.dropna(subset=[text_col])
    characters = split(regexp_replace(lower(text_col), WHITE_SPACE + "{2,}", " "), "")
    # Repartition by key before exploding, so the far more numerous n-grams are counted without a shuffle.
    term_freqs = materialize(
        non_null.filter(F.col(text_col) != "")
        .repartition(shuffle_partitions(df), key_col)
        .select(key_col, characters.alias("characters"))
        .select(key_col, explode_outer(ngrams("characters", max_n, "")).alias("ngram"))
        .groupBy(key_col, "ngram")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = (
        term_freqs.groupBy("ngram")
        .agg(count("*").alias("df"))
        .filter(F.col("df") >= min_documents)
    )
    idf = 1 + log((1 + non_null.agg(count("*")).scalar()) / (1 + F.col("df")))
    weighted = salted_join(term_freqs, doc_freqs.withColumn("idf", idf), ["ngram"])
    return weighted.selectExpr(
        key_col,
        "ngram",
        "df",
        f"tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key_col})) AS weight",
    )


def distinguishing_ngrams(
    df: DataFrame, text_col: str, is_good: Column, top_k: int, min_documents: int
) -> DataFrame:
    """Return the ``top_k`` unigrams and bigrams per ``side`` ('good' or 'bad'), ranked by document frequency ratio."""
    labelled = df.select(
        is_good.alias("good"), tokens(text_col).alias("tokens")
    ).filter("good IS NOT NULL")
    counts = (
        labelled.select(
            "good", explode(array_distinct(ngrams("tokens", 2, " "))).alias("ngram")
        )
        .groupBy("ngram")
        .agg(count_if("good").alias("n_good"), count_if(~F.col("good")).alias("n_bad"))
        .filter(F.col("n_good") + F.col("n_bad") >= min_documents)
        .withColumn("ratio", expr("(n_good + 1) / (n_bad + 1)"))
    )
    class_scores = melt(
        counts,
        counts.columns,
        "side",
        {"good": {"lean": "ratio"}, "bad": {"lean": -F.col("ratio")}},
    )
    ranked = top_k_per_group(
        class_scores,
        ["side"],
        [desc("lean"), expr("n_good + n_bad").desc(), "ngram"],
        top_k,
        "ngram_rank",
    )
    class_ratio = df.agg((count_if(~is_good) + 2) / (count_if(is_good) + 2)).scalar()
    return ranked.select(
        "side",
        "ngram_rank",
        "ngram",
        "n_good",
        "n_bad",
        log(F.col("ratio") * class_ratio).alias("log_ratio"),
    )


def lexicon_scorer(positive: Sequence[str], negative: Sequence[str]) -> SentenceScorer:
    """Build a scorer whose ``magnitude`` counts lexicon matches and whose ``score`` is their polarity, from -1 to 1."""

    def count_matches(terms: Column) -> Column:
        return struct(
            count_wordlist_matches(terms, positive).alias("up"),
            count_wordlist_matches(terms, negative).alias("down"),
        )

    def score_polarity(counts: Column) -> Column:
        magnitude = counts["up"] + counts["down"]
        return struct(
            null_to_zero(try_divide(counts["up"] - counts["down"], magnitude)).alias(
                "score"
            ),
            magnitude.alias("magnitude"),
        )

    return lambda sentence: evaluate_once(
        evaluate_once(words(sentence), count_matches), score_polarity
    )


def aggregate_sentence_scores(
    df: DataFrame, keep_cols: Sequence[str], text_col: str, scorer: SentenceScorer
) -> DataFrame:
    """Compute summary statistics of each text's raw and magnitude-weighted sentence scores, without a shuffle.

    ``scorer`` maps a sentence to a struct of ``score`` and ``magnitude``. The minimum and maximum are included because
    one strongly negative sentence often matters more than the overall sentiment.
    """
    scored = df.select(
        *keep_cols,
        transform(split_sentences(text_col, r"[.!?\n]"), scorer).alias("scored"),
    )
    score_arrays = scored.selectExpr(
        *keep_cols,
        "scored.score AS score",
        "transform(scored, s -> s.score * s.magnitude) AS weighted",
    )
    score_cols = ("score", "weighted")
    with_means = score_arrays.withColumns(
        {
            f"{col}_mean": try_divide(array_sum(col), array_size(col))
            for col in score_cols
        }
    )

    def summarize(col: str) -> list[Column]:
        sum_of_squares = array_sum(
            transform(col, lambda value: F.pow(value - F.col(f"{col}_mean"), 2))
        )
        stddev = when(array_min(col) == array_max(col), 0.0).otherwise(
            sqrt(try_divide(sum_of_squares, array_size(col)))
        )
        statistics = {
            "min": array_min(col),
            "max": array_max(col),
            "mean": F.col(f"{col}_mean"),
            "std": stddev,
        }
        return [value.alias(f"{col}_{name}") for name, value in statistics.items()]

    n_sentences = coalesce(array_size("score"), lit(0)).alias("n_sentences")
    return with_means.select(
        *keep_cols,
        n_sentences,
        *(stat for col in score_cols for stat in summarize(col)),
    )
