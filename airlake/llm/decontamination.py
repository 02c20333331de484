"""Detect benchmark contamination in training texts, allowing for word substitutions.

Both datasets are hashed with spaced seeds: masks that ignore some positions of a window (Kucherov
et al., "Multiseed lossless filtration"). Matching hashes give candidate alignments between a text
and a benchmark item, which are then verified word by word.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from airlake.llm.corpus import settle, sha256, text_or_empty
from airlake.llm.tasks import group_into_lists, map_slices, broadcast_model
from airlake.llm.words import TokenizedTexts, tokenize_alphanumeric, window_hashes
from airlake.operators.joins import lookup_table

# 1 marks a hashed position. Any 13-word window with two substitutions matches at least one mask.
MASKS = ("1111111", "1110100111", "11001110101")

# Bloom filter size in 64-bit words (16 MB). The filter drops most training hashes before the join.
BLOOM_FILTER_WORDS = 2**21
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

_PASSAGES_TYPE = """array<struct<
    start: long, words: array<long>, seeds: array<struct<seed: long, place: long>>
>>"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_replaced: int = 2,
    masks: Sequence[str] = MASKS,
) -> DataFrame:
    """Return ``doc_id, digest, contaminated, overlaps`` for each row of ``docs``.

    Texts are tokenized into lowercase alphanumeric words. A text overlaps an item of ``benchmark``
    (``item_id, text``) if they share ``window`` consecutive words with at most ``max_replaced``
    substitutions. The masks are validated to ensure they detect every such overlap. A shorter item,
    even a single word, must appear in full, with at most the same substitution rate. Items with no
    words never match.

    ``overlaps`` lists ``(start, end, item_id, replaced)`` for each alignment, using zero-based word
    offsets into the text. Null and empty texts have no overlaps. Duplicate texts are compared once.
    """
    _validate_masks(masks, window, max_replaced)
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    lengths_by_mask = _assign_masks_by_length(items, masks, window, max_replaced)
    extract_passages = functools.partial(
        _extract_candidate_passages, masks=lengths_by_mask, reach=window
    )
    items = items.select(
        "item_id", inline(map_slices(col("text"), extract_passages, _PASSAGES_TYPE))
    )
    items = settle(items.withColumn("item", monotonically_increasing_id()))
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )

    bloom_filter = broadcast_model(docs.sparkSession, _build_bloom_filter(item_seeds))
    candidates = map_slices(
        text_or_empty(),
        lambda texts: extract_passages(texts, bloom_filter.value),
        _PASSAGES_TYPE,
    )
    digest = sha256(text_or_empty()).alias("digest")
    scanned_docs = settle(docs.select("doc_id", digest, candidates.alias("passages")))
    candidate_docs = scanned_docs.filter(size("passages") > 0).dropDuplicates(
        ["digest"]
    )
    passages = settle(candidate_docs.select("digest", inline("passages")))

    seed_matches = passages.select("digest", "start", inline("seeds")).join(
        item_seeds, "seed"
    )
    shift = (col("place") - col("item_place")).alias("shift")
    alignments = settle(
        seed_matches.select("digest", "start", "item", shift).distinct()
    )
    item_words = items.select("item", "item_id", col("words").alias("item_words"))
    aligned = alignments.join(item_words, "item").join(
        passages.drop("seeds"), ["digest", "start"]
    )
    overlap = struct("start", "end", "item_id", "replaced")
    overlaps = _verify_alignments(aligned, window, max_replaced).groupBy("digest")
    overlaps = settle(overlaps.agg(sort_array(collect_set(overlap)).alias("overlaps")))
    return scanned_docs.join(overlaps, "digest", "left").select(
        "doc_id",
        "digest",
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_overlaps` flags as contaminated, preserving all columns."""
    report = find_overlaps(docs, benchmark, **options)
    contaminated = lookup_table(
        report.filter("contaminated").select("digest").distinct()
    )
    return docs.join(
        contaminated, sha256(text_or_empty()) == contaminated["digest"], "left_anti"
    )


def _validate_masks(masks: Sequence[str], window: int, max_replaced: int) -> None:
    placements = [
        {offset + pos for pos in _mask_offsets(mask)}
        for mask in masks
        for offset in range(window - len(mask) + 1)
    ]
    for replaced in itertools.combinations(range(window), max_replaced):
        if not any(placement.isdisjoint(replaced) for placement in placements):
            raise ValueError(
                f"The masks miss {window} words with those at {replaced} replaced"
            )


def _assign_masks_by_length(
    items: DataFrame, masks: Sequence[str], window: int, max_replaced: int
) -> dict[str, list[int]]:
    """Map each mask to the item lengths it applies to, in words and capped at ``window``."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.bincount(tokenize_alphanumeric(texts).owners, minlength=len(texts))
        return pa.array(np.minimum(counts, window))

    lengths_by_mask = {mask: [window] for mask in masks}
    lengths = items.select(map_slices(col("text"), count_words, "long")).distinct()
    for (length,) in lengths.collect():
        if 0 < length < window:
            for mask in _short_item_masks(length, length * max_replaced // window):
                lengths_by_mask.setdefault(mask, []).append(length)
    return lengths_by_mask


def _short_item_masks(length: int, max_replaced: int) -> set[str]:
    """Generate masks for a short item that must match in full.

    If the item is split into ``max_replaced + 2`` parts, at least two contain no substitutions.
    """
    num_parts = min(max_replaced + 2, length)
    return {
        "".join(
            "01"[pos * num_parts // length in hashed_parts] for pos in range(length)
        ).strip("0")
        for hashed_parts in itertools.combinations(
            range(num_parts), num_parts - max_replaced
        )
    }


def _mask_offsets(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. Each seed sets bits in one word, so one aggregation suffices."""
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("seed").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word")
    nonzero_words = (
        seeds.groupBy(word_index).agg(bit_or(expr(bits_expr)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _generate_seeds(
    hashes: np.ndarray,
    words: TokenizedTexts,
    masks: Mapping[str, list[int]],
    wanted: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per mask, the start offsets and hashes of windows that pass Bloom filter ``wanted``.

    If ``wanted`` is None, the texts are benchmark items, and each uses only the masks for its length.
    """
    for mask, item_lengths in masks.items():
        starts, seeds = window_hashes(hashes, words.owners, _mask_offsets(mask))
        seeds = seeds.view(np.int64)
        if wanted is None:
            lengths = np.minimum(
                np.bincount(words.owners), max(map(max, masks.values()))
            )
            mask_applies = np.isin(lengths, item_lengths)[words.owners[starts]]
            starts = starts[mask_applies]
            seeds = seeds[mask_applies]
        for shift in () if wanted is None else _BLOOM_FILTER_SHIFTS:
            hits = np.flatnonzero(
                wanted[seeds & (BLOOM_FILTER_WORDS - 1)] >> (seeds >> shift & 63) & 1
            )
            starts, seeds = starts[hits], seeds[hits]
        yield starts, seeds


def _extract_candidate_passages(
    texts: pa.Array,
    wanted: np.ndarray | None = None,
    *,
    masks: Mapping[str, list[int]],
    reach: int,
) -> pa.ListArray:
    """Return each text's passages within ``reach`` words of a seed, with word hashes and seeds."""
    words = tokenize_alphanumeric(texts)
    hashes = words.hashes()
    starts, seeds = map(
        np.concatenate, zip(*_generate_seeds(hashes, words, masks, wanted))
    )
    order = np.argsort(starts)
    starts, seeds = starts[order], seeds[order]

    row_ids = words.owners[starts]
    row_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    span_starts = np.maximum(starts - reach, row_offsets[row_ids])
    span_ends = np.minimum(starts + reach, row_offsets[row_ids + 1])
    is_first_seed = np.ones(len(starts), bool)
    is_first_seed[1:] = (row_ids[1:] != row_ids[:-1]) | (
        span_starts[1:] > span_ends[:-1]
    )
    seed_passage_ids = np.cumsum(is_first_seed) - 1
    span_starts = span_starts[is_first_seed]
    span_ends = span_ends[np.roll(is_first_seed, -1)]
    row_ids = row_ids[is_first_seed]

    word_passage_ids = np.repeat(np.arange(len(span_starts)), span_ends - span_starts)
    word_indices = (
        np.arange(len(word_passage_ids))
        + (span_ends - np.cumsum(span_ends - span_starts))[word_passage_ids]
    )
    seed_structs = pa.StructArray.from_arrays(
        [seeds, starts - span_starts[seed_passage_ids]], ["seed", "place"]
    )
    fields = {
        "start": span_starts - row_offsets[row_ids],
        "words": group_into_lists(
            hashes[word_indices].view(np.int64), word_passage_ids, len(span_starts)
        ),
        "seeds": group_into_lists(seed_structs, seed_passage_ids, len(span_starts)),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return group_into_lists(passages, row_ids, len(texts))


def _verify_alignments(aligned: DataFrame, window: int, max_replaced: int) -> DataFrame:
    """Return the candidate alignments that contain an overlap.

    The item's first word is aligned with word ``shift`` of the passage. ``breaks`` lists the
    mismatch positions, with sentinels at both ends. A span with ``slack`` mismatches lies between
    ``breaks[i]`` and ``breaks[i + slack + 1]``.
    """
    with_bounds = aligned.selectExpr(
        "*",
        "int(greatest(shift, 0)) AS skipped",
        "int(greatest(-shift, 0)) AS item_skipped",
        "least(size(words) - skipped, size(item_words) - item_skipped) AS length",
        f"least(size(item_words), {window}) AS needed",
        f"int(needed * {max_replaced} div {window}) AS slack",
    )
    with_mismatches = with_bounds.selectExpr(
        "digest",
        "item_id",
        "start + skipped AS origin",
        "needed",
        "slack",
        """concat(
            array(-1),
            filter(
                sequence(0, length - 1), i -> words[skipped + i] != item_words[item_skipped + i]
            ),
            array_repeat(length, slack + 1)
        ) AS breaks""",
    )
    with_spans = with_mismatches.selectExpr(
        "*",
        """filter(
            sequence(0, size(breaks) - slack - 2), i -> breaks[i + slack + 1] - breaks[i] > needed
        ) AS openings""",
    )
    return with_spans.filter("size(openings) > 0").selectExpr(
        "digest",
        "item_id",
        "origin + breaks[array_min(openings)] + 1 AS start",
        "origin + breaks[array_max(openings) + slack + 1] AS end",
        "size(filter(breaks, i -> origin + i >= start AND origin + i < end)) AS replaced",
    )
