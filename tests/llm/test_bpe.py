"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airlake.llm import bpe, queries
from airlake.llm.chunks import ChunkCache
from airlake.llm.vocabularies import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

EDGE_CASE_CHARACTERS = "aAbsetz 019.,'!\n\t\r\x1c\x85  　é«測🙂"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return create_reference_encoder(vocabulary.ranks, SPLIT_PATTERN)


def create_reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("name", [queries.MULTILINGUAL_RANKS, "byte_bpe_50k.tiktoken"])
def test_prefix_table_matches_reference_after_append_truncate_and_rewrite(name):
    vocabulary = bpe.load_vocabulary(resolve_tokenizer_path(name))
    encode_unsplit = create_reference_encoder(vocabulary.ranks, r"[\s\S]+")
    table = bpe.PrefixTable(vocabulary)
    rng = random.Random(1)
    text = ""
    for step in range(1_500):
        suffix = rng.choice(
            [
                generate_text(step, 1),
                rng.choice(EDGE_CASE_CHARACTERS) * rng.randint(1, 40),
            ]
        )
        prefix = text[: rng.randint(len(text) // 2, len(text))]
        text = prefix + suffix
        if step % 2:
            table.truncate(len(prefix.encode()))
            table.append(suffix.encode())
        else:
            table.rewrite(text.encode())
        assert table.ids() == encode_unsplit(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=30), min_size=1, max_size=4)
)
def test_chunked_encoding_matches_reference_when_cache_overflows(expected_ids, texts):
    def encode_uncached(chunks):
        return pa.array(map(expected_ids, chunks), pa.list_(pa.int32()))

    cache = ChunkCache(max_bytes=100)
    for _ in range(3):
        sliced = pa.array(["before", *texts])[1:]
        assert cache.encode(sliced, encode_uncached).to_pylist() == list(
            map(expected_ids, texts)
        )


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_DOCUMENTS), "ids", "decoded", "other"
    )
    expected = [
        (doc_id, text, expected_ids(text or ""), (text or "").encode(), "extra")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary), expected)
    assert_same_rows(bpe.round_trip(docs_df, vocabulary), expected)
    assert bpe.round_trip(corpus(spark, []), vocabulary).collect() == []


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert bpe.decode(null_ids_df, vocabulary).first().decoded == b""
    with pytest.raises(Exception, match="IndexError"):
        bpe.decode(spark.sql("SELECT array(99999) AS ids"), vocabulary).collect()


def test_apply_edits_matches_encoding_of_edited_text(spark, vocabulary, expected_ids):
    rng, rows, expected = random.Random(2), [], []
    for doc_id in range(2_000):
        text, replacement = (
            "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(n)))
            for n in (40, 4)
        )
        start = rng.randint(0, len(text))
        end = start + rng.randrange(4)
        rows.append((doc_id, expected_ids(text), start, end, replacement))
        expected.append((doc_id, expected_ids(text[:start] + replacement + text[end:])))
    rows += [(-1, expected_ids("un"), None, None, "done"), (-2, None, 3, 9, None)]
    expected += [(-1, expected_ids("undone")), (-2, [])]
    schema = "doc_id long, ids array<int>, start int, end int, replacement string"
    edited_df = bpe.apply_edits(
        spark.createDataFrame(rows, schema).coalesce(1), vocabulary
    )
    assert_same_rows(edited_df.select("doc_id", "ids"), expected)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_query_hashes_token_ids_of_every_document(spark, expected_ids):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, expected_ids(text)) for doc_id, text in load_sample_documents()
    )
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(
        queries.bpe_round_trip(spark, get_sample_data_dir("sf0.01")), expected
    )
