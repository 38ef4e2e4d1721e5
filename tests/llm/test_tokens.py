"""Test that token shards round-trip exactly and that packing matches an exhaustive search of bucket boundaries."""

import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foresift.llm import words
from foresift.llm.addressable_codes import AddressableCodes, ArrayReader
from foresift.llm.length_buckets import (
    assign_bucketed_batches,
    optimal_boundaries,
    token_ids,
    token_lengths,
)
from foresift.llm.token_files import (
    TokenShard,
    read_token_files,
    token_checksums,
    write_token_files,
)
from foresift.llm.tokenizer import Encoder, resolve_vocabulary_path
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

TOKENIZER = resolve_vocabulary_path("word_bpe_49k.json")


def reference_token_ids(texts, path=TOKENIZER):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 300_001])
@pytest.mark.parametrize("spread", [0.5, 3, 12])
def test_addressable_codes_support_random_access_and_range_reads(count, spread):
    rng = np.random.default_rng(count)
    values = np.minimum(
        2 ** np.minimum(rng.exponential(spread, count), 33) - 1, 2**32 - 1
    ).astype(np.uint32)
    serialized = b"".join(
        part.tobytes() + bytes(-part.nbytes % 8)
        for part in AddressableCodes.encode(values).arrays()
    )
    codes = AddressableCodes.read(ArrayReader(serialized))
    positions = rng.permutation(count)
    assert np.array_equal(codes.at(positions), values[positions])
    for start, end in [(0, count), *np.sort(rng.integers(0, count + 1, (20, 2)))]:
        assert np.array_equal(codes.between(start, end), values[start:end])
    assert count < 1000 or spread > 3 or len(serialized) < count
    with pytest.raises(IndexError):
        codes.at([count])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 10**8])
def test_encoder_matches_reference_tokenizer(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(words, "CACHE_BYTES", cache_bytes)
    texts = [
        "It's  ΟΔΟΣ. é ́x",
        "",
        " ",
        "a b\x1cc 's <|endoftext|>x 123",
        "it's\r\nİ\x0c!",
    ]
    encoder = Encoder(Path(resolve_vocabulary_path(name)).read_text())
    expected = reference_token_ids(texts, resolve_vocabulary_path(name))
    ids, offsets = encoder.ids(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.fixture(scope="module")
def both_encoders():
    return Encoder(Path(TOKENIZER).read_text()), Tokenizer.from_file(TOKENIZER)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aISs'.,!* \n\x001É\u0301\u0307Σ", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_encoder_fast_paths_preserve_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, corpus, tmp_path):
    rows = [
        (n * 37 % 101, generate_text(n, n)) for n in range(40)
    ] + make_edge_case_rows()
    manifest = write_token_files(
        corpus(rows), str(tmp_path), TOKENIZER, end_id=2, shard_tokens=100
    ).collect()
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (row[0], [*ids, 2])
        for row, ids in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (doc_id, *ids) for doc_id, ids in expected
    )
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.ids) for row in stored[:-1])]
    ).tolist()
    checksums = [(*row[:3], zlib.crc32(np.array(row.ids, "<u4"))) for row in stored]
    assert_rows_equal(token_checksums(spark, str(tmp_path)), checksums)

    stream = np.concatenate([row.ids for row in stored])
    assert len(manifest) > 1
    for shard in manifest:
        sampled_ids = TokenShard.open(f"{tmp_path}/{shard.file}").tokens.at(
            [0, shard.n_tokens // 2]
        )
        assert (
            sampled_ids.tolist()
            == stream[[shard.start, shard.start + shard.n_tokens // 2]].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_files(corpus(rows), str(tmp_path), TOKENIZER, end_id=2)


def test_empty_table_produces_empty_corpus_and_no_batches(spark, corpus, tmp_path):
    write_token_files(corpus([]), str(tmp_path), TOKENIZER, end_id=2)
    assert token_checksums(spark, str(tmp_path)).count() == 0
    assert assign_bucketed_batches(token_lengths(corpus([]), TOKENIZER)).count() == 0


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(limit for limit in boundaries if limit >= length)
            for length, n in histogram.items()
        )

    candidates = combinations(
        sorted(histogram)[:-1], min(n_buckets, len(histogram)) - 1
    )
    actual = optimal_boundaries(histogram, n_buckets)
    assert len(actual) <= n_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*candidate, max(histogram)]) for candidate in candidates
    )


def test_batches_contain_each_token_once_and_respect_token_budget(corpus):
    rows = [(n, generate_text(n, n % 40)) for n in range(150)] + make_edge_case_rows()
    packed = assign_bucketed_batches(
        token_lengths(corpus(rows), TOKENIZER), 64, n_buckets=4, batch_tokens=300
    ).toPandas()
    lengths = [len(ids) + 1 for ids in reference_token_ids(row[1] for row in rows)]
    expected = Counter(
        (row[0] or 0, pos, min(n - pos, 64))
        for row, n in zip(rows, lengths)
        for pos in range(0, n, 64)
    )
    assert (
        Counter(zip(packed.doc_id.fillna(0), packed.token_start, packed.n_tokens))
        == expected
    )

    boundaries = optimal_boundaries(Counter(packed.n_tokens), 4)
    assert packed.padded_length.tolist() == [
        boundaries[np.searchsorted(boundaries, n)] for n in packed.n_tokens
    ]
    batches = packed.groupby("batch_id")
    assert list(batches.groups) == list(range(len(batches)))
    for _, batch in batches:
        [limit] = set(batch.padded_length)
        is_last = (
            batch.batch_id.iloc[0]
            == packed.batch_id[packed.padded_length == limit].max()
        )
        assert sorted(batch.slot) == list(range(len(batch)))
        assert len(batch) == 300 // limit or (is_last and len(batch) < 300 // limit)


def test_edge_case_rows_are_packed_as_uint32_when_end_id_exceeds_uint16(corpus):
    rows, end_id = make_edge_case_rows(), 70_000
    packed = assign_bucketed_batches(
        token_ids(corpus(rows), TOKENIZER, end_id), 64, n_buckets=1, batch_tokens=300
    ).collect()
    padded = [
        [*ids, *[end_id] * (64 - len(ids) % 64)]
        for ids in reference_token_ids(row[1] for row in rows)
    ]
    expected = Counter(
        tuple(ids[pos : pos + 64]) for ids in padded for pos in range(0, len(ids), 64)
    )
    assert (
        Counter(tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in packed)
        == expected
    )


def test_rows_without_tokens_produce_no_sequences(table):
    lengths = table([(1, None), (2, 0), (3, 5), (3, 5)], "doc_id long, n_tokens int")
    assert_rows_equal(
        assign_bucketed_batches(lengths), [(3, 0, 5, 0, 5, 0, 0), (3, 0, 5, 0, 5, 0, 1)]
    )
