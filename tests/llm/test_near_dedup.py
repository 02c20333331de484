"""Tests for near-duplicate detection, using an all-pairs comparison as the reference."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from airlake.llm import hyperminhash, near_dedup, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    mutate_text,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_near_dedup(rows, width: int):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if min_size and 5 * min_size >= 4 * max_size and labels[i] != labels[j]:
            if 9 * len(left & right) >= 4 * (min_size + max_size):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes, registers = hyperminhash.compute_sketches(pa.array(texts), 1).flatten()
    return hyperminhash.unpack_registers(registers), sizes.to_numpy()


def make_number_sequence(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("union", [10, 100, 2_000])
def test_pairs_at_threshold_have_accurate_jaccard_estimates_and_share_lsh_band(union):
    estimates = []
    for start in range(0, 300 * union, union):
        end = start + union
        pair = sketches(
            [
                make_number_sequence(start, end - union // 10),
                make_number_sequence(start + union // 10, end),
            ]
        )
        estimates.append(hyperminhash.estimate_jaccard(*pair)[0][0, 1])
        assert np.equal(*hyperminhash.band_keys(pair[0], 6)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_disjoint_sets_have_expected_collision_rate_and_share_no_lsh_band():
    registers, sizes = sketches(
        [make_number_sequence(n * 1_000, n * 1_000 + 1_000) for n in range(200)]
    )
    pairs = np.triu_indices(len(sizes), 1)
    collisions = ((registers[:, None] == registers) & (registers != 0)).sum(axis=2)[
        pairs
    ]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(1_000, 1_000), rel=0.15
    )
    single_word_keys = hyperminhash.band_keys(
        sketches([str(word) for word in range(20)])[0], 6
    )
    assert len(np.unique(single_word_keys)) == single_word_keys.size


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_case_short_and_borderline_texts(spark, width):
    five_shingle_text = make_number_sequence(0, width + 4)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [
                "One",
                "one\n",
                "one one",
                "É",
                "é",
                five_shingle_text,
                five_shingle_text.rpartition(" ")[0],
            ]
        ),
        (10, make_number_sequence(100, 199 + width)),
        (11, make_number_sequence(100, 178 + width)),
        (12, mutate_text(generate_text(1008, 60_000), 1, 100)),
        (None, "ONE"),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows), "digest", "node", "kept")
    result_df = near_dedup.find_near_duplicates(docs_df, shingle_words=width).drop(
        "digest"
    )
    assert_same_rows(result_df, reference_near_dedup(rows, width))


def test_groups_larger_than_block_size_stay_connected(spark):
    base_text = generate_text(1, 100)
    variant_text = mutate_text(base_text, 0, 9)
    texts = [mutate_text(base_text, seed, 1 + seed % 8) for seed in range(150)]
    texts += [mutate_text(variant_text, seed, 1) for seed in range(40)] + [
        base_text
    ] * 100
    texts += itertools.accumulate(
        range(60), lambda text, seed: mutate_text(text, seed, 4), initial=variant_text
    )
    rows = list(enumerate(texts))
    expected = list(reference_near_dedup(rows, 2))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    result_df = near_dedup.find_near_duplicates(
        corpus(spark, rows), shingle_words=2, block_size=8
    )
    assert_same_rows(result_df.drop("digest"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, mutate_text(text, 1, 2)),
        (3, generate_text(2, 50)),
        (4, None),
        (5, ""),
    ]
    deduped_df = near_dedup.remove_near_duplicates(
        with_conflicting_columns(corpus(spark, rows), "digest")
    )
    assert_same_rows(deduped_df, [(*row, "extra") for row in (rows[0], *rows[3:])])


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    result_df = queries.near_copies(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(result_df, reference_near_dedup(load_sample_documents(), 2))
