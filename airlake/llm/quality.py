"""Text quality classifier based on subword embeddings (Joulin et al., "Bag of Tricks for Efficient
Text Classification").

A text is represented by the mean of learned embeddings for its words, word bigrams, character
n-grams within words, and an end-of-text marker. Features are hashed into a fixed-size embedding
table, and a softmax layer maps the mean to class probabilities. Case and punctuation are preserved
because they help identify low-quality text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length

from airlake.llm.corpus import sample_labelled_documents, text_or_empty
from airlake.llm.tasks import group_into_lists, map_slices, raw_bytes, broadcast_model
from airlake.llm.words import (
    count_values_by_row,
    hash_strings,
    tokenize_whitespace,
    window_hashes,
)

BUCKETS = 2**18
NGRAM_CHARS = (2, 3, 4)
MAX_EPOCHS = 200

# Two embedding rows are reserved. All repeated-word bigrams share one, because the signal is the
# repetition rather than the word itself.
_END_OF_TEXT = BUCKETS
_REPEATED_WORD = BUCKETS + 1
_ROWS = BUCKETS + 2


class QualityModel(NamedTuple):
    """Hashed feature embeddings and the output matrix that maps their mean to two class logits."""

    embeddings: np.ndarray
    output: np.ndarray


class _Features:
    """Embedding indices for a batch: subwords per distinct word and context features per text."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = tokenize_whitespace(texts)
        word_hashes = hash_strings(words.distinct)
        word_ids = np.arange(len(word_hashes))
        padded = pc.binary_join_element_wise(
            " ", words.distinct.cast(pa.string()), " ", ""
        )
        utf32_bytes = raw_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4")
        char_to_word = np.repeat(word_ids, pc.utf8_length(padded).to_numpy())
        ngrams = [
            window_hashes(code_points, char_to_word, range(size))
            for size in NGRAM_CHARS
        ]
        self.subword_owners = np.concatenate(
            [word_ids, *(char_to_word[pos] for pos, _ in ngrams)]
        )
        self.subwords = _rows(
            np.concatenate([word_hashes, *(hashes for _, hashes in ngrams)])
        )

        pos, bigrams = window_hashes(word_hashes[words.codes], words.owners, range(2))
        bigrams = np.where(
            words.codes[pos] == words.codes[pos + 1], _REPEATED_WORD, _rows(bigrams)
        )
        self.context_owners = np.concatenate([words.owners[pos], np.arange(len(texts))])
        self.contexts = np.concatenate(
            [bigrams, np.full(len(texts), _END_OF_TEXT, np.int32)]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each text."""
        word_sums = np.bincount(self.subword_owners, weights[self.subwords])
        sums = np.bincount(self.context_owners, weights[self.contexts])
        return sums + np.bincount(
            self.words.owners, word_sums[self.words.codes], len(sums)
        )

    def counts(self) -> pa.StructArray:
        """Return the distinct feature ids and their counts for each text."""
        order = np.argsort(self.subword_owners, kind="stable")
        subwords_by_word = group_into_lists(
            self.subwords[order], self.subword_owners[order], len(self.words.distinct)
        )
        token_subwords = subwords_by_word.take(self.words.codes)
        subword_to_text = np.repeat(
            self.words.owners, token_subwords.value_lengths().to_numpy()
        )
        feature_ids, text_indices, counts = count_values_by_row(
            np.concatenate([token_subwords.values.to_numpy(), self.contexts]),
            np.concatenate([subword_to_text, self.context_owners]),
        )
        columns = (feature_ids, counts.astype(np.float32))
        lists = [
            group_into_lists(values, text_indices, text_indices[-1] + 1)
            for values in columns
        ]
        return pa.StructArray.from_arrays(lists, ["rows", "counts"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 24 * 1024 * 1024,
    dimensions: int = 8,
    steps: int = 24_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and ``label`` (1 for high-quality text).

    Training uses a sample of at most ``max_examples`` untruncated texts totalling at most
    ``max_bytes``. Executors count the features, then the driver runs up to ``steps`` iterations of
    stochastic gradient descent. Null labels are ignored; with no examples, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    keys, remaining_bytes = [], max_bytes
    for sample_key, size in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            keys.append(sample_key)
            remaining_bytes -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(keys, pa.int64())})
    )
    feature_counts = map_slices(
        col("text"),
        lambda texts: _Features(texts).counts(),
        "struct<rows: array<int>, counts: array<float>>",
        size=256 * 1024,
    )
    training_docs = sample.join(broadcast(keys_df), "draw")
    table = training_docs.select(
        "draw", "label", feature_counts.alias("features")
    ).toArrow()
    examples = [
        (*(field.values.to_numpy() for field in table["features"][row].values()), label)
        for _, row, label in sorted(
            zip(
                table["draw"].to_pylist(), range(len(table)), table["label"].to_pylist()
            )
        )
    ]
    return _fit_sgd(
        examples, dimensions, steps, learning_rate, np.random.default_rng(seed)
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that ``text`` is high quality.

    Null or empty text is scored using only the end-of-text embedding. Rows are scored
    independently, so no shuffle is needed.
    """
    return docs.withColumn("score", _predict_probability(docs.sparkSession, model))


def remove_junk(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows with a `score` of at least ``min_score``, preserving the input schema."""
    return docs.filter(_predict_probability(docs.sparkSession, model) >= min_score)


def _predict_probability(spark: SparkSession, model: QualityModel) -> Column:
    # Mean pooling and the output layer are linear, so each embedding reduces to its log odds.
    log_odds = broadcast_model(
        spark, model.embeddings @ np.diff(model.output, axis=1)[:, 0]
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        features = _Features(texts)
        mean_log_odds = features.sums(log_odds.value) / features.sums(
            np.ones(_ROWS, np.float32)
        )
        return pa.array((1 + np.tanh(mean_log_odds / 2)) / 2)

    return map_slices(text_or_empty(), predict_batch, "double", size=1024 * 1024)


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    dimensions: int,
    steps: int,
    learning_rate: float,
    random: np.random.Generator,
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    embeddings = random.uniform(-0.01, 0.01, (_ROWS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    if not examples:
        return QualityModel(embeddings, output)
    steps = min(steps, MAX_EPOCHS * len(examples))
    epochs = [
        random.permutation(len(examples)) for _ in range(steps // len(examples) + 1)
    ]
    for step, example_index in enumerate(np.concatenate(epochs)[:steps].tolist()):
        feature_ids, counts, label = examples[example_index]
        frequencies = counts / counts.sum()
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[label] -= 1
        # Skip confident, correct predictions, since their updates would be negligible.
        if gradient[label] < -1e-3:
            gradient *= learning_rate * (1 - step / steps)
            embeddings[feature_ids] = vectors - np.outer(frequencies, output @ gradient)
            output -= np.outer(hidden, gradient)
    return QualityModel(embeddings, output)
