"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from airlake.llm import decontamination, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    mutate_text,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

BENCHMARK_ITEM = generate_text(1, 30)


def benchmark(spark, *texts):
    return corpus(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def has_fuzzy_ngram_overlap(text: str, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) <= 2
        for i, j in itertools.product(
            range(len(doc_words) - 12), range(len(item_words) - 12)
        )
    )


def test_matches_any_two_word_substitutions_but_not_three(spark):
    words = BENCHMARK_ITEM.split()[5:18]
    patterns = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join(
            "other" if position in replaced else word
            for position, word in enumerate(words)
        )
        for replaced in patterns
    ]
    result_df = decontamination.find_overlaps(
        corpus(spark, enumerate(texts)), benchmark(spark, BENCHMARK_ITEM)
    )
    expected = [
        (doc_id, len(replaced) == 2) for doc_id, replaced in enumerate(patterns)
    ]
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_embedded_mutated_passages_match_brute_force(spark):
    rng = random.Random(1)
    items = [generate_text(seed, 25) for seed in range(3)]
    texts = []
    for seed in range(100, 250):
        passage = mutate_text(rng.choice(items), seed, rng.randrange(9)).split()[
            rng.randrange(12) :
        ]
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randrange(30)),
                    *passage,
                    generate_text(-seed, seed % 20),
                ]
            )
        )
    result_df = decontamination.find_overlaps(
        corpus(spark, enumerate(texts)), benchmark(spark, *items)
    )
    expected = [
        any(has_fuzzy_ngram_overlap(text, item) for item in items) for text in texts
    ]
    assert 30 < sum(expected) < 120
    assert_same_rows(result_df.select("doc_id", "contaminated"), enumerate(expected))


def test_reports_overlap_spans_and_requires_full_length_match_for_short_items(spark):
    short_item = generate_text(2, 9)
    tiny_item = generate_text(3, 3)
    mutated_item = BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[15], "other")
    rows = [
        (
            1,
            f"{generate_text(4, 50_000)} «{BENCHMARK_ITEM.upper().replace(' ', ', ')}» and then {mutated_item}",
        ),
        (2, f"so {short_item}."),
        (3, f"{short_item.rpartition(' ')[0]} other {tiny_item}"),
        (4, f"{tiny_item.rpartition(' ')[0]} other {short_item.rpartition(' ')[0]}"),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, *rows]), "digest", "overlaps", "item_id"
    )
    items_df = benchmark(spark, BENCHMARK_ITEM, short_item, tiny_item, None, "")
    result = decontamination.find_overlaps(docs_df, items_df.union(items_df)).collect()
    assert len(result) == len(EDGE_CASE_DOCUMENTS) + 4
    assert {row.doc_id: row.overlaps for row in result if row.contaminated} == {
        1: [(50_000, 50_030, 0, 0), (50_032, 50_062, 0, 1)],
        2: [(1, 10, 1, 0)],
        3: [(0, 9, 1, 1), (9, 12, 2, 0)],
    }


def test_substitution_tolerance_scales_with_item_length(spark):
    items = [generate_text(length, length) for length in range(1, 14)] + [
        "天空為什麼是藍色的，請說明"
    ]
    texts = [f"問：{items[-1]}。"]
    expected = [[(1, 3, 13, 0)]]
    for item_id, words in enumerate(map(str.split, items[:-1])):
        for num_replaced in range(3):
            for replaced in itertools.combinations(range(len(words)), num_replaced):
                passage = [
                    "other" if i in replaced else word for i, word in enumerate(words)
                ]
                texts.append(" ".join(["before"] * 20 + passage + ["after"] * 20))
                is_match = num_replaced / len(words) <= 2 / 13
                expected.append(
                    [(20, 20 + len(words), item_id, num_replaced)] if is_match else []
                )
    result_df = decontamination.find_overlaps(
        corpus(spark, enumerate(texts)), benchmark(spark, *items)
    )
    assert [row.overlaps for row in result_df.orderBy("doc_id").collect()] == expected


def test_remove_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        corpus(
            spark, [*EDGE_CASE_DOCUMENTS, (-6, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
        ),
        "digest",
    )
    clean_df = decontamination.remove_contaminated(
        docs_df, benchmark(spark, BENCHMARK_ITEM)
    )
    assert_same_rows(clean_df, [(*row, "extra") for row in EDGE_CASE_DOCUMENTS])


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    assert (
        decontamination.find_overlaps(
            corpus(spark, []), benchmark(spark, BENCHMARK_ITEM)
        ).count()
        == 0
    )
    docs_df = corpus(spark, [(1, BENCHMARK_ITEM)])
    assert decontamination.remove_contaminated(docs_df, benchmark(spark)).count() == 1


def test_rejects_masks_that_could_miss_overlaps(spark):
    with pytest.raises(ValueError, match="miss"):
        decontamination.find_overlaps(
            corpus(spark, []), benchmark(spark), max_replaced=3
        )


def test_query_flags_documents_containing_benchmark_items(spark):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    data_dir = get_sample_data_dir("sf0.01")
    items = list(
        map(
            normalise,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalise(text) for doc_id, text in load_sample_documents()}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result_df = queries.benchmark_overlaps(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(result_df, expected)
