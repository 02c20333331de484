"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a noisy-OR: each distinct word and stem in a text adds its weight to the evidence, and
the score is ``1 - exp(-evidence)``, so non-toxic text cannot dilute an explicit insult. A stem
shared with non-toxic words is a weak signal on its own, so additional features capture whether it
recurs in different words and whether it is prominent in the text's vocabulary.

Abusive text often names its target, so naive training would learn that identity terms are toxic.
To prevent this, identity terms in labelled sentences are swapped for others in the same category,
and the change in evidence is penalised in the loss (Garg et al., "Counterfactual fairness in text
classification through robustness").
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
)

from airlake.llm.corpus import sample_labelled_documents, settle, text_or_empty
from airlake.llm.tasks import group_into_lists, map_slices, broadcast_model, iter_slices
from airlake.llm.words import (
    TokenizedTexts,
    count_values_by_row,
    hash_strings,
    tokenize_alphanumeric,
)

# Candidate stems are formed by removing a suffix of up to this many characters. Training learns
# which stems are shared by the inflected forms of an insult.
MAX_ENDING_CHARS = 4
MIN_STEM_CHARS = 3
# A stem is prominent if it occurs in at least this fraction of a text's distinct words.
PROMINENT_SHARE = 0.005
MAX_MENTION_SETS = 10_000
# Feature dropout rate, so that insults that co-occur with others still receive weight.
DROPOUT = 0.5

# Single-word, lowercase identity terms. Terms in the same row are interchangeable.
IDENTITY_TERMS = (
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("female", "male", "transgender", "trans", "nonbinary", "cisgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "turkish",
        "japanese",
    ),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)


class ToxicityModel(NamedTuple):
    """Model parameters: the bias term (``base``), feature hashes and their weights."""

    base: float
    features: np.ndarray
    weights: np.ndarray


class _SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class _SparseBinaryMatrix:
    """Sparse binary matrix stored as column indices per row, using four bytes per nonzero entry."""

    def __init__(self, rows: pa.ListArray, num_columns: int) -> None:
        self.shape = (len(rows), num_columns)
        self._blocks, row_offset = [], 0
        for block in iter_slices(rows):
            lengths = block.value_lengths().to_numpy()
            nonempty = np.flatnonzero(lengths)
            self._blocks.append(
                (row_offset + nonempty, lengths[nonempty], block.flatten().to_numpy())
            )
            row_offset += len(block)

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        for rows, lengths, columns in self._blocks:
            sums[rows] = np.add.reduceat(vector[columns], np.cumsum(lengths) - lengths)
        return sums

    def minima(self, vector: np.ndarray) -> np.ndarray:
        row_minima = np.full(self.shape[0], np.inf)
        for rows, lengths, columns in self._blocks:
            row_minima[rows] = np.minimum.reduceat(
                vector[columns], np.cumsum(lengths) - lengths
            )
        return row_minima

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for rows, lengths, columns in self._blocks:
            sums += np.bincount(columns, np.repeat(vector[rows], lengths), len(sums))
        return sums


def train(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and a ``label`` of 1 for toxic texts.

    Trains on a sample of at most ``max_examples`` full texts. The candidate features are all those
    found in toxic texts, since no others can indicate toxicity. Examples are deduplicated by text
    and label and weighted by count. ``fairness`` scales the penalty on the squared change in
    evidence after an identity swap, and ``l1_penalty`` is the L1 regularisation strength.
    Swaps cover the `MAX_MENTION_SETS` most frequent combinations of terms in a sentence.
    Null labels are ignored; a model without toxic examples scores every text near 0.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    texts = sample.groupBy("label", "text").agg(
        F.min("draw").alias("draw"), F.count("*").alias("copies")
    )
    feature_hashes = map_slices(col("text"), _extract_features, "array<long>")
    examples = settle(
        texts.select("draw", "label", "copies", feature_hashes.alias("features"))
    )

    feature_counts = (
        examples.select("label", "copies", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.max("label").alias("toxic"),
            expr("sum((1 - label) * copies)").alias("harmless"),
        )
        .filter(col("toxic") == 1)
        .toArrow()
        .sort_by("feature")
    )
    features = feature_counts["feature"].combine_chunks()
    features_bc = broadcast_model(docs.sparkSession, features.to_numpy())

    def to_feature_indices(lists: pa.ListArray) -> pa.ListArray:
        return group_into_lists(
            *_lookup_feature_indices(lists, pa.array(features_bc.value)), len(lists)
        )

    columns = map_slices(col("features"), to_feature_indices, "array<int>").alias(
        "columns"
    )
    positives = examples.filter(col("label") == 1).select("draw", "copies", columns)
    positives = positives.toArrow().sort_by("draw")
    toxic_rows = positives["columns"].combine_chunks()
    copies = positives["copies"].to_numpy()
    costs = feature_counts["harmless"].to_numpy() + l1_penalty
    swaps = _identity_swap_deltas(sample, identity_terms, features)

    active = _active_features(
        _SparseBinaryMatrix(toxic_rows, len(features)), copies, costs, swaps
    )
    blocks = [
        group_into_lists(*_lookup_feature_indices(block, pa.array(active)), len(block))
        for block in iter_slices(toxic_rows)
    ]
    bias, weights = _fit(
        _SparseBinaryMatrix(pa.concat_arrays(blocks or [toxic_rows]), len(active)),
        copies,
        costs[active],
        sample.count() - copies.sum() + l1_penalty,
        swaps._replace(
            columns=np.searchsorted(active, swaps.columns),
            shape=(swaps.shape[0], len(active)),
        ),
        fairness,
    )
    return ToxicityModel(
        bias, features.to_numpy()[active[weights > 0]], weights[weights > 0]
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``text`` is toxic.

    Null or empty text gets the model's minimum score. Rows are scored independently, so no shuffle
    is needed.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        bias, features, weights = model_bc.value
        columns, row_ids = _lookup_feature_indices(
            _extract_features(texts), pa.array(features)
        )
        evidence = bias + np.bincount(row_ids, weights[columns], len(texts))
        return pa.array(-np.expm1(-evidence))

    return docs.withColumn(
        "score", map_slices(text_or_empty(), predict_probabilities, "double")
    )


def _extract_features(texts: pa.Array, as_excerpts: bool = False) -> pa.ListArray:
    """Return each text's distinct feature hashes: words, stems, and recurring or prominent stems.

    With ``as_excerpts``, every stem counts as recurring, as it may recur in the surrounding text.
    """
    words = tokenize_alphanumeric(texts)
    codes, row_ids, _ = count_values_by_row(words.codes, words.owners)
    vocabulary = TokenizedTexts(row_ids, codes, words.distinct)
    stems, stem_row_ids, counts = _count_stems(vocabulary)
    recurring = (counts > 1) | as_excerpts
    prominent = counts >= PROMINENT_SHARE * np.bincount(row_ids)[stem_row_ids]

    feature_groups = [(vocabulary.hashes(), row_ids)]
    for kind, mask in enumerate(
        (counts > 0, recurring, prominent, recurring & prominent), 1
    ):
        feature_groups.append((stems[mask] + np.uint64(kind), stem_row_ids[mask]))
    hashes, row_ids = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(row_ids, kind="stable")
    return group_into_lists(hashes[order].view(np.int64), row_ids[order], len(texts))


def _count_stems(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stem hash, row index and word count for each distinct (text, stem) pair."""
    prefixes = [
        pc.utf8_slice_codeunits(words.distinct, 0, -suffix_length)
        for suffix_length in range(1, MAX_ENDING_CHARS + 1)
    ]
    stems = pa.concat_arrays([words.distinct, *prefixes]).dictionary_encode()
    codes = stems.indices.to_numpy().reshape(len(prefixes) + 1, len(words.distinct))[
        :, words.codes
    ]
    long_enough = pc.utf8_length(stems.dictionary).to_numpy() >= MIN_STEM_CHARS
    pairs, counts = np.unique(
        (words.owners << 32 | codes)[long_enough[codes]], return_counts=True
    )
    return hash_strings(stems.dictionary)[pairs & 0xFFFFFFFF], pairs >> 32, counts


def _lookup_feature_indices(
    lists: pa.ListArray, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and row index of each list element found in ``features``."""
    columns = pc.index_in(lists.flatten(), value_set=features).fill_null(-1).to_numpy()
    row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return columns[columns >= 0], row_ids[columns >= 0]


def _identity_swap_deltas(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]], features: pa.Array
) -> _SparseMatrix:
    """Build a matrix with one row per identity swap: original minus counterfactual features.

    A swap leaves other words unchanged, so sentences are grouped by their identity terms. Rows are
    scaled so that the squared penalty for each sentence is averaged over a term's replacements.
    """
    categories = {term: category for category in identity_terms for term in category}
    pattern = rf"(?U)\b(?:{'|'.join(map(re.escape, categories))})\b"
    sentences = sample.filter(lower("text").rlike(pattern)).select(
        explode(split(lower("text"), r"[.!?\n]")).alias("sentence")
    )
    matches = sort_array(
        array_distinct(regexp_extract_all("sentence", lit(pattern), 0))
    )
    mentions = sentences.groupBy(matches.alias("terms")).count()

    swap_weights = Counter()
    for terms, count in mentions.orderBy(desc("count"), "terms").take(MAX_MENTION_SETS):
        for old in filter(categories.__contains__, terms):
            for new in set(categories[old]) - {old}:
                swapped = sorted({*terms, new} - {old})
                swap_weights[" ".join(terms), " ".join(swapped)] += count / (
                    len(categories[old]) - 1
                )

    pairs = sorted(swap_weights)
    scale = np.sqrt([swap_weights[pair] for pair in pairs])
    texts = pa.array([text for pair in pairs for text in pair], pa.string())
    columns, row_ids = _lookup_feature_indices(
        _extract_features(texts, as_excerpts=True), features
    )
    values = scale[row_ids // 2] * (1 - 2 * (row_ids % 2))
    return _SparseMatrix(row_ids // 2, columns, values, (len(pairs), len(features)))


def _active_features(
    positives: _SparseBinaryMatrix,
    copies: np.ndarray,
    costs: np.ndarray,
    swaps: _SparseMatrix,
) -> np.ndarray:
    """Return the feature indices left after pruning those with provably zero weight in `_fit`.

    At the optimum, a feature unaffected by swaps has nonzero weight only if the total gradient from
    its toxic texts offsets its cost. Each text's gradient is bounded by the minimum cost of such
    features, unless that feature's weight is capped, in which case the cap bounds the gradient.
    """
    is_swapped = np.isin(np.arange(len(costs)), swaps.columns)
    min_costs = positives.minima(np.where(is_swapped, np.inf, costs))
    max_gradient = np.maximum(min_costs, copies * DROPOUT / (1 - DROPOUT))
    return np.flatnonzero(
        is_swapped | (positives.transposed_times(max_gradient) >= costs)
    ).astype(np.int32)


def _fit(
    positives: _SparseBinaryMatrix,
    copies: np.ndarray,
    costs: np.ndarray,
    bias_cost: float,
    swaps: _SparseMatrix,
    fairness: float,
) -> tuple[float, np.ndarray]:
    """Minimise the convex loss with multiplicative updates, which keep all weights positive.

    The loss of a non-toxic text equals its evidence, so it is folded into the feature ``costs``. In
    a noisy-OR, `DROPOUT` is equivalent to capping each weight; weights are rescaled after training.
    """
    bias = 0.01
    weights = np.full(positives.shape[1], 0.01)
    abs_swaps = swaps._replace(values=np.abs(swaps.values))
    for _ in range(400):
        evidence = np.minimum(bias + positives.times(weights), 50)
        gradient = copies / np.expm1(evidence)
        fairness_gradient = 2 * fairness * swaps.transposed_times(swaps.times(weights))
        # Damping the numerator and denominator reduces the step size without changing the optimum.
        damping = positives.transposed_times(gradient * evidence)
        damping = damping + 2 * fairness * abs_swaps.transposed_times(
            abs_swaps.times(weights)
        )
        ratio = (positives.transposed_times(gradient) - fairness_gradient + damping) / (
            costs + damping
        )
        weights = np.minimum(weights * ratio, -np.log(DROPOUT))
        bias = max(
            bias * (gradient.sum() + copies.sum()) / (bias_cost + copies.sum()), 1e-6
        )
    probabilities = -np.expm1(-weights) / (1 - DROPOUT)
    return bias, -np.log1p(-0.99 * probabilities)
