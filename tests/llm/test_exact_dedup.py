"""Tests for exact deduplication, using a group-by on the raw text as the reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length

from airlake.llm import exact_dedup, queries
from airlake.llm.corpus import sha256
from tests.llm.support import EDGE_CASE_DOCUMENTS, corpus, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
TEXTS = ["aa", "ab", "aa ", "AA", "b", "ab", "aa", "c"]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(TEXTS * 3),
    (-20, "zz"),
    (-21, "zz"),
    (None, "b"),
]


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(member_ids), doc_id == keep_id


@pytest.mark.parametrize("count", [1, 2, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    digests = np.random.default_rng(count).integers(
        0, 2**64, (count + 100, 4), np.uint64
    )
    perfect_hash = exact_dedup.PerfectHash.of(digests[:count])
    assert sorted(perfect_hash.slots(digests[:count])) == list(range(count))
    assert set(perfect_hash.slots(digests[count:])) <= set(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 64


def test_keeps_max_id_per_duplicate_group(spark):
    result_df = exact_dedup.find_duplicates(
        with_conflicting_columns(corpus(spark, ROWS), "digest", "kept", "winner")
    )
    assert_same_rows(result_df.select(COLUMNS), reference_exact_dedup(ROWS))
    assert {row.known for row in result_df.collect()} == {True, False}


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr("airlake.llm.corpus.MAX_BROADCAST_IDS", 0)

    def hash_by_length(text):
        return sha256(length(text).cast("string"))

    result_df = exact_dedup.find_duplicates(corpus(spark, ROWS), digest=hash_by_length)
    assert_same_rows(result_df.select(COLUMNS), reference_exact_dedup(ROWS))


def test_saved_index_deduplicates_incremental_batch(spark, folder):
    history_df = corpus(spark, [(1, "old"), (2, "old"), (3, "older")])
    exact_dedup.build_index(history_df).save(folder)
    index = exact_dedup.DigestIndex.load(spark, folder, history_df)
    batch_df = corpus(spark, [(3, "older"), (10, "old"), (11, "new"), (12, "new")])
    assert_same_rows(
        exact_dedup.find_duplicates(batch_df, index).select(
            "doc_id", "keep_id", "kept", "known"
        ),
        [
            (3, 3, True, True),
            (10, 2, False, True),
            (11, 12, False, False),
            (12, 12, True, False),
        ],
    )


def test_removes_duplicates_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (None, "b"),
        (4, "c"),
        (4, "d"),
        (5, "d"),
    ]
    deduped_df = exact_dedup.remove_copies(
        with_conflicting_columns(corpus(spark, rows), "digest", "kept")
    )
    expected = [(2, "a"), (3, None), (None, "b"), (4, "c"), (5, "d")]
    assert_same_rows(deduped_df, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries.EXACT_COPIES_SQL
    )
