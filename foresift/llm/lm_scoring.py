"""Document scoring with a byte-level PPM model and a word unigram baseline.

Both models are tables that grow with the corpus. The few frequent entries are broadcast and summed map-side. The rest
go through a shuffle join, where no key is frequent enough to cause skew. Neither model is pruned.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from foresift.llm.arrays import sums, to_lists
from foresift.llm.documents import document_id, sanitized_text
from foresift.llm.ppm import byte_grams, score_ngrams
from foresift.llm.tasks import chunks, partial_sum_by_key
from foresift.llm.words import Tokens, split_words
from foresift.sources.workspace import store

# Size of a broadcast table entry, excluding its key.
ENTRY_BYTES = 16


def _word_tokens(texts: pa.Array) -> Tokens:
    """Split each text into ASCII-lowercased words and append an empty string as the end token."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
    return Tokens(codes, vocabulary, words.offsets + np.arange(len(words.offsets)))


def _count_token_occurrences(
    df: DataFrame, tokenize: Callable[[pa.Array], Tokens], key: str, key_type: str
) -> DataFrame:
    """Count each distinct token's occurrences in all rows (``n``) and in training rows (``n_train``)."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        tokens = tokenize(chunk["text"])
        held_out = np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(tokens.offsets)
        )
        n = np.bincount(tokens.codes)
        n_train = n - np.bincount(tokens.codes[held_out], minlength=len(n))
        return pa.table({key: tokens.vocabulary, "n": n, "n_train": n_train})

    partial_counts = df.mapInArrow(
        lambda batches: partial_sum_by_key(map(count_chunk, chunks(batches)), [key]),
        f"{key} {key_type}, n long, n_train long",
    )
    return store(
        partial_counts.groupBy(key).agg(
            F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
        )
    )


def _select_frequent_entries(
    model: DataFrame, key_bytes: Column, max_bytes: int
) -> pa.Table:
    """Collect the model entries that are frequent enough to broadcast.

    An entry qualifies if its relative frequency is at least its share of ``max_bytes``, so the result fits that limit.
    """
    total = model.agg(F.sum("n")).scalar()
    return (
        model.filter(col("n") / total >= (key_bytes + ENTRY_BYTES) / max_bytes)
        .drop("n", "n_train")
        .toArrow()
    )


def _lookup_tokens(
    tokens: Tokens, lookup_table: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """For each text, sum the lookup table's value columns over the matched tokens and list the unmatched tokens."""
    key, *value_cols = lookup_table.column_names
    entry_indices = pc.index_in(
        tokens.vocabulary, lookup_table[key].cast(tokens.vocabulary.type)
    )
    matched_sums = {
        name: sums(
            lookup_table[name]
            .take(entry_indices)
            .fill_null(0)
            .to_numpy()[tokens.codes],
            tokens.offsets,
        )
        for name in value_cols
    }
    rare_positions = np.flatnonzero(
        entry_indices.is_null().to_numpy(zero_copy_only=False)[tokens.codes]
    )
    rare_tokens = to_lists(
        tokens.vocabulary.take(tokens.codes[rare_positions]),
        rare_positions.searchsorted(tokens.offsets),
    )
    return {**matched_sums, f"rare_{key}s": rare_tokens}


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows. Duplicates each count in training.

    ``score`` is the log10 probability of the text's bytes and end marker under PPM with contexts of up to ``order``
    bytes, and ``bits_per_byte`` is the corresponding code length. Without training rows all bytes are equally likely.

    The baseline's tokens are the ASCII-lowercased words plus one end token. ``n_tokens`` counts the tokens in the text,
    ``n_known`` those of them seen in training, and ``train_tokens`` all tokens in the training set. ``base_score`` is
    the text's unigram log10 probability with add-one smoothing.

    ``broadcast_bytes`` limits how much of each model is broadcast and does not affect the result.
    """
    texts = docs.select(
        document_id(),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitized_text(),
    )
    split_grams = partial(byte_grams, order=order)
    grams = store(
        score_ngrams(
            _count_token_occurrences(texts, split_grams, "gram", "long"), order
        )
    )
    words = _count_token_occurrences(texts, _word_tokens, "word", "string").selectExpr(
        "*", "bigint(n_train > 0) AS n_known", "log10(n_train + 1) AS log_counts"
    )
    train_tokens, train_vocab_size = words.selectExpr(
        "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (
            _select_frequent_entries(words, octet_length("word"), broadcast_bytes),
            _select_frequent_entries(grams, lit(0), broadcast_bytes),
        )
    )

    def score_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_grams = broadcast_tables.value
        for chunk in chunks(batches):
            tokens = _word_tokens(chunk["text"])
            symbols = split_grams(chunk["text"])
            passthrough = {name: chunk[name] for name in ("doc_id", "held_out")}
            counts = {
                "n_tokens": np.diff(tokens.offsets),
                "n_symbols": np.diff(symbols.offsets),
            }
            yield pa.record_batch(
                passthrough
                | counts
                | _lookup_tokens(tokens, frequent_words)
                | _lookup_tokens(symbols, frequent_grams)
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_symbols long, "
        "n_known long, log_counts double, rare_words array<string>, score double, rare_grams array<long>"
    )
    partial_scores = store(
        texts.mapInArrow(score_frequent_tokens, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    score_terms = partial_scores.drop("rare_words", "rare_grams")
    for key, model in (("word", words), ("gram", grams)):
        rare_scores = partial_scores.select(
            "row", explode(f"rare_{key}s").alias(key)
        ).join(model.hint("shuffle_hash"), key)
        score_terms = score_terms.unionByName(
            rare_scores.drop(key, "n", "n_train"), allowMissingColumns=True
        )
    totals = score_terms.groupBy("row").agg(
        *(
            F.max(name).alias(name)
            for name in ("doc_id", "held_out", "n_tokens", "n_symbols")
        ),
        *(F.sum(name).alias(name) for name in ("n_known", "log_counts", "score")),
    )
    return totals.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        f"log_counts - n_tokens * log10({train_tokens + train_vocab_size + 1}) AS base_score",
        "score",
        "-score / log10(2) / n_symbols AS bits_per_byte",
    )
