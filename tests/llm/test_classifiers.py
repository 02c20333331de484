"""Tests for the quality and toxicity classifiers. Insults and identity mentions are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from airlake.llm import quality, queries, toxicity
from airlake.llm.corpus import sample_labelled_documents
from airlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted, get_sample_data_dir


def score_texts(spark, classifier, model, texts) -> np.ndarray:
    scored_df = classifier.score(corpus(spark, enumerate(texts)), model)
    return np.array([row.score for row in sorted(scored_df.collect())])


def train_classifier(spark, classifier, examples, **options):
    texts, labels = zip(*examples)
    docs_df = corpus(spark, enumerate(texts))
    return classifier.train(
        docs_df, create_labels_df(spark, enumerate(labels)), **options
    )


# Some insults in the sample languages also occur as benign words.
@pytest.mark.parametrize(
    "query, label, recalls",
    [
        (queries.quality_scores, "quality", [0.95, 0.95]),
        (queries.toxicity_scores, "toxic", [0.99, 0.9]),
    ],
)
def test_per_class_recall_on_held_out_documents(spark, query, label, recalls):
    data_dir = get_sample_data_dir("sf0.1")
    scored = query(spark, data_dir).toArrow().to_pandas()
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert len(scored) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    recall_by_class = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    )
    assert (recall_by_class >= recalls).all()


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_no_leakage_from_held_out_labels_or_other_columns(
    spark, tmp_path, query, label
):
    data_dir = get_sample_data_dir("sf0.001")
    baseline = collect_sorted(query(spark, data_dir))
    is_held_out = col("doc_id").isin([row[0] for row in baseline if row[1]])
    flipped_label = when(is_held_out, 1 - col(label)).otherwise(col(label))
    labels_df = read_table(spark, data_dir, "labels").withColumn(label, flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), baseline)


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, classifier):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_DOCUMENTS), "score", "label", "draw"
    )
    labels = [
        (-1, 0),
        (-3, 1),
        (None, 1),
        (-5, 0),
        (-5, 1),
        (-6, None),
        (-7, 0),
        (-8, 1),
        (99, 1),
    ]
    scored = classifier.score(
        docs_df, classifier.train(docs_df, create_labels_df(spark, labels))
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("classifier, score", [(quality, 0.5), (toxicity, 0.0)])
def test_empty_training_set_yields_constant_score(spark, classifier, score):
    model = classifier.train(corpus(spark, []), create_labels_df(spark, []))
    assert score_texts(spark, classifier, model, ["a text", None]) == pytest.approx(
        score, abs=1e-3
    )
    assert classifier.score(corpus(spark, []), model).collect() == []


def test_sample_respects_max_examples_and_ignores_unmatched_labels(spark):
    docs_df = corpus(spark, [(doc_id, "text") for doc_id in range(30)])
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(-500, 20)])
    assert sample_labelled_documents(docs_df, labels_df, max_examples=10).count() == 10


def test_quality_filter_generalises_to_unseen_words(spark):
    def repetitive_text(seed):
        return " ".join(
            word for word in generate_text(seed, 6).split() for _ in range(8)
        )

    def all_caps_text(seed):
        return generate_text(seed, 40).upper().replace(" ", "!! ")

    examples = [(generate_text(seed, 40), 1) for seed in range(60)]
    examples += [
        (make_junk(seed), 0)
        for make_junk in (repetitive_text, all_caps_text)
        for seed in range(60, 75)
    ]
    model = train_classifier(spark, quality, examples)
    unseen_df = corpus(
        spark,
        enumerate([generate_text(100, 40), repetitive_text(101), all_caps_text(102)]),
    )
    filtered_df = quality.remove_junk(
        with_conflicting_columns(unseen_df, "score"), model
    )
    assert_same_rows(filtered_df, [(0, generate_text(100, 40), "extra")])


def test_identity_term_swapping_prevents_false_positives_on_neutral_mentions(spark):
    # Mimic the bias of real moderation data: two groups appear only in the toxic examples.
    insults = [
        "idiots",
        "scum",
        "vermin",
        "losers",
        "morons",
        "trash",
        "vile",
        "filthy",
    ]
    remarks = ["live here", "sing well", "are my friends", "met today", "cook dinner"]
    target_groups = ["gay", "muslim"]
    other_groups = ["straight", "christian", "lesbian", "hindu"]
    examples = [
        (f"{group} people are {insult}.", 1)
        for group in target_groups
        for insult in insults
    ] * 3
    examples += [
        (f"{group} people {remark}.", 0) for group in other_groups for remark in remarks
    ] * 4
    neutral = [f"I am {group} and I like tea" for group in target_groups]
    abusive = [
        f"those {group} {insult}" for group in ("gay", "hindu") for insult in insults
    ]

    baseline_model = train_classifier(spark, toxicity, examples, fairness=0.0)
    debiased_model = train_classifier(spark, toxicity, examples)
    assert score_texts(spark, toxicity, baseline_model, neutral).min() > 0.7
    assert score_texts(spark, toxicity, debiased_model, neutral).max() < 0.1
    assert score_texts(spark, toxicity, debiased_model, abusive).min() > 0.7
    assert (
        score_texts(
            spark, toxicity, debiased_model, [generate_text(1, 50_000) + " Vermin!"]
        )[0]
        > 0.7
    )


def test_identity_term_inflections_across_sentences_are_not_flagged(spark):
    insults = [
        "idiots",
        "scum",
        "vermin",
        "losers",
        "morons",
        "trash",
        "vile",
        "filthy",
    ]
    examples = [
        (f"I met a muslim. All muslims are {insult}.", 1) for insult in insults
    ] * 6
    for group in ("christian", "hindu", "sikh", "atheist"):
        examples += [(f"I met a {group}. All {group}s are welcome.", 0)] * 20
    model = train_classifier(spark, toxicity, examples)
    neutral_score, abusive_score = score_texts(
        spark, toxicity, model, ["A muslim. Two muslims.", "sikh vermin"]
    )
    assert neutral_score < 0.1 and abusive_score > 0.7


@pytest.mark.parametrize("stem", ["zork", "grumblax"])
def test_detects_insult_with_unseen_suffix(spark, stem):
    suffixes = [
        "a",
        "en",
        "ig",
        "os",
        "um",
        "ly",
        "te",
        "ser",
        "bar",
        "mus",
        "ner",
        "dom",
    ]
    examples = [(f"you are {stem}{suffix}", 1) for suffix in suffixes]
    examples += [(f"you are {stem[:-1]}y{suffix}", 0) for suffix in suffixes] * 4
    model = train_classifier(spark, toxicity, examples)
    abusive_score, neutral_score = score_texts(
        spark, toxicity, model, [f"{stem}heit", f"{stem[:-1]}yheit"]
    )
    assert neutral_score < 0.1 and abusive_score > 0.7


def test_learns_insults_despite_duplicates_of_long_toxic_text(spark):
    insults = ["idiots", "scum", "vermin", "losers"]
    long_toxic_text = generate_text(0, 6_000)
    examples = [
        (f"{generate_text(seed, 8)} {insults[seed % 4]}", 1) for seed in range(1, 61)
    ]
    examples += [(generate_text(seed, 8), 0) for seed in range(100, 400)]
    model = train_classifier(
        spark, toxicity, [*examples, *[(long_toxic_text, 1)] * 200]
    )
    abusive = [long_toxic_text, *(f"you {insult}" for insult in insults)]
    assert score_texts(spark, toxicity, model, abusive).min() > 0.7
    assert (
        score_texts(spark, toxicity, model, ["you angel", generate_text(500, 8)]).max()
        < 0.1
    )
