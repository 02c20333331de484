"""Tests for line deduplication. The reference compares each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from airlake.llm import queries
from airlake.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    mutate_text,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plans, get_sample_data_dir


def reference_line_dedup(rows, min_percent: int = 80):
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = frozenset(line.lower().encode().split())
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if words and any(
                100 * shared >= min_percent * (total - shared)
                for shared, total in overlaps
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.add(words)
        yield doc_id, "\n".join(kept_lines), removed_indices


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_small_vocabulary_lines_match_brute_force(spark, min_percent):
    rng = random.Random(min_percent)
    words = generate_text(1, 30).split()

    def generate_line() -> str:
        return " ".join(rng.choices(words, range(1, 31), k=rng.randrange(25)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8))) for doc_id in range(150)
    ]
    result_df = remove_similar_lines(corpus(spark, rows), min_percent)
    assert_same_rows(result_df, reference_line_dedup(rows, min_percent))


def test_large_groups_of_short_and_long_borderline_lines_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("airlake.llm.corpus.MAX_BROADCAST_IDS", 0)
    short_line = generate_text(1, 40)
    long_line = generate_text(2, 600)
    lines = [mutate_text(short_line, seed, seed % 6) for seed in range(400)]
    lines += [mutate_text(long_line, seed, 25 + seed % 30) for seed in range(60)]
    rows = list(enumerate(random.Random(1).sample(lines, len(lines))))
    assert_same_rows(
        remove_similar_lines(corpus(spark, rows)), reference_line_dedup(rows)
    )


def test_handles_edge_case_documents_and_threshold_boundary(spark):
    expected_changes = {
        (1, "a b c d e\n\nD\tC  b A\r\n\nf g h"): ("a b c d e\n\n\nf g h", [2]),
        (2, "a b c d e f\na b c d e f g\nf g h i"): ("f g h i", [0, 1]),
        (3, mutate_text(generate_text(1008, 60_000), 1, 100)): ("", [0]),
        (4, generate_text(-4, 30)): ("", [0]),
        (5, "again\n\n" * 50_000): (
            "again" + "\n" * 50_001,
            list(range(2, 100_000, 2)),
        ),
    }
    rows = [*EDGE_CASE_DOCUMENTS, *expected_changes, *expected_changes]
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "removed_lines", "place", "document", "line"
    )
    with executed_plans(spark) as plans:
        result = remove_similar_lines(docs_df).drop("document", "line").toArrow()
    assert_same_rows(
        result,
        [(row[0], *expected_changes.get(row, (row[1], [])), "extra") for row in rows],
    )
    for forbidden_operator in (
        "Python",
        "Pandas",
        "InArrow",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(forbidden_operator in plan for plan in plans)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = [
        (doc_id, len(removed_indices), ",".join(map(str, removed_indices)), text)
        for doc_id, text, removed_indices in reference_line_dedup(
            load_sample_documents("sf0.001")
        )
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, get_sample_data_dir("sf0.001")), expected
    )
