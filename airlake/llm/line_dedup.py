"""Remove near-duplicate lines using an exact set-similarity join in Spark SQL.

When each line's words are sorted by ascending frequency, two similar lines must share a word in
their prefixes. Only those prefixes are joined, with length and positional filters (Xiao et al.,
"Efficient similarity joins for near duplicate detection") and a bitmap filter on each word set
(Sandes, Teodoro and Melo, "Bitmap filter"). The filters operate on word hashes and produce no false
negatives. Jaccard similarity is verified on the words themselves.

One earlier match is enough to remove a line, so lines are only compared in semi joins: a large
group of similar lines yields one row per line rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from airlake.llm.corpus import prefilter_by_ids, settle, temp_column_name
from airlake.operators.joins import lookup_table
from airlake.session import default_settings

# Number of hash buckets for word counts. Collisions can only overestimate a word's frequency,
# and the join is exact under any word ordering that is consistent across lines.
FREQUENCY_BUCKETS = 2**20
_PAGES = 64

_SPARK_CONF = {
    # Fit all buckets in the fast level of the aggregation's two-level hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    # The frequency table is an uncorrelated subquery, so it is safe to use in a lambda.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
}

_BITMAPS = ("bitmap_0", "bitmap_1")
_OTHER_WHITESPACE = "\t\v\f\r"


def remove_similar_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Remove near-duplicates of earlier lines from ``text`` and add a ``removed_lines`` column.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by zero-based line
    number. Each line is lowercased and split on ASCII whitespace into a set of words. A line is
    removed if its Jaccard similarity with any earlier line, removed or not, is at least
    ``min_percent``. Blank lines and null texts are preserved. Duplicate rows count as one document,
    and different texts with the same id are ordered by their hash.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    with default_settings(docs.sparkSession, _SPARK_CONF):
        lines = settle(
            _compute_line_features(
                _explode_lines(docs), _log_word_frequencies(docs), min_percent
            )
        )

    # Match exact duplicates by digest, so only the first occurrence enters the similarity join.
    duplicate_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    occurrences = lines.join(lookup_table(duplicate_digests), "digest", "left_semi")
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(struct("place", "line")).alias("first")
    )
    joined = lines.join(lookup_table(first_occurrences), "digest", "left")
    exact_duplicates = joined.filter(col("place") != col("first.place")).select("place")
    distinct_lines = joined.filter(coalesce("first.line", "line") == col("line"))
    near_duplicates = _find_near_duplicate_lines(
        distinct_lines, lines.select("line", "place"), docs, min_percent
    )
    return _remove_lines(docs, exact_duplicates.unionByName(near_duplicates))


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version"))


def _normalized_text() -> Column:
    """Lowercase the text and replace ASCII whitespace other than line feeds with spaces."""
    text = col("text")
    has_other_whitespace = greatest(*map(text.contains, _OTHER_WHITESPACE))
    normalized = regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    return lower(when(has_other_whitespace, normalized).otherwise(text))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line, with its normalized ``content`` and corpus position (``place``)."""
    split_docs = docs.select(
        _document_key().alias("document"),
        split(_normalized_text(), "\n").alias("contents"),
    )
    lines = split_docs.select(
        "document", posexplode_outer("contents").alias("number", "content")
    )
    return lines.select(struct("document", "number").alias("place"), "content")


def _log_word_frequencies(docs: DataFrame) -> Column:
    """Return a fixed-size array of log-scaled word counts, indexed by hash bucket."""
    lines = docs.select(explode_outer(split(lower("text"), "\n")).alias("content"))
    words = lines.select(explode_outer(split("content", " ")).alias("word"))
    buckets = words.select(_frequency_bucket(xxhash64("word")).alias("id"))
    counts = (
        buckets.union(docs.sparkSession.range(FREQUENCY_BUCKETS)).groupBy("id").count()
    )
    log_frequency = least(floor(3 * log2("count")), lit(127)).cast("byte")

    def collect_in_id_order(value: Column) -> Column:
        return sort_array(collect_list(struct("id", value.alias("value"))))["value"]

    page = floor(col("id") * _PAGES / FREQUENCY_BUCKETS).alias("page")
    pages = (
        counts.groupBy(page)
        .agg(collect_in_id_order(log_frequency))
        .toDF("id", "levels")
    )
    return settle(
        pages.agg(flatten(collect_in_id_order(col("levels"))).alias("levels"))
    ).scalar()


def _constant_array(values: Iterable[int]) -> Column:
    """Build an array of longs from a single string literal rather than one literal per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _frequency_bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(lit(FREQUENCY_BUCKETS - 1).cast("long"))


def _compute_line_features(
    lines: DataFrame, log_frequencies: Column, min_percent: int
) -> DataFrame:
    """Assign each non-blank line a unique id and compute the features used by the join filters.

    Spark evaluates higher-order functions and their inputs in interpreted mode, once per word. The
    lambdas therefore look values up rather than compute them, and their inputs are precomputed.
    """
    zero = lit(0).cast("long")

    def sort_key(word_hash: Column) -> Column:
        frequency_bits = shiftleft(
            log_frequencies[_frequency_bucket(word_hash)].cast("long"), 56
        )
        # Arrays with non-nullable elements are sorted without boxing.
        return coalesce(
            frequency_bits.bitwiseOR(shiftrightunsigned(word_hash, 8)), zero
        )

    def build_bitmap(half: int) -> Column:
        bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
        bit_masks = _constant_array(bits + [0] * 64 if half else [0] * 64 + bits)
        return aggregate(
            "hashes", zero, lambda acc, h: acc.bitwiseXOR(bit_masks[h.bitwiseAND(127)])
        )

    hashes = transform(split("content", " "), lambda word: xxhash64(word))
    hashed_lines = lines.filter(trim("content") != "").select(
        "place",
        unhex(sha2("content", 256)).substr(1, 16).alias("digest"),
        array_remove(array_distinct(hashes), xxhash64(lit(""))).alias("hashes"),
    )
    size = F.size("hashes")
    prefix_length = (
        size - ceil(size * lit(min_percent).cast("long") / 100).cast("int") + 1
    )
    return hashed_lines.select(
        monotonically_increasing_id().alias("line"),
        "place",
        "digest",
        size.alias("size"),
        *(build_bitmap(half).alias(name) for half, name in enumerate(_BITMAPS)),
        F.slice(sort_array(transform("hashes", sort_key)), 1, prefix_length).alias(
            "prefix"
        ),
    )


def _build_prefix_index(lines: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index with one posting for each ``word`` in a line's prefix.

    ``largest`` is the maximum size of a matching line whose first shared word is this one. Only
    words from that position on can be shared, so the bound equals the length filter at the first
    position and tightens into the positional filter at later positions.
    """
    max_size_expr = (
        f"int({100 + min_percent}L * (size - pos) DIV {min_percent} - size) AS largest"
    )
    postings = lines.select("line", "size", *_BITMAPS, posexplode("prefix"))
    return postings.selectExpr("line", "size", *_BITMAPS, "col AS word", max_size_expr)


def _candidate_condition(min_percent: int) -> Column:
    """Build the join condition for postings ``a`` and ``b``, assuming no earlier word is shared."""
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _BITMAPS
    )
    return F.expr(
        f"""a.word = b.word AND a.size <= b.largest AND b.size <= a.largest
        AND {100 + min_percent}L * ({hamming_distance}) <= {100 - min_percent}L * (a.size + b.size)"""
    )


def _meets_similarity_threshold(min_percent: int) -> Column:
    intersection_size = "size(array_intersect(a.words, b.words))"
    total_size = "(size(a.words) + size(b.words))"
    return F.expr(
        f"{100 + min_percent}L * {intersection_size} >= {min_percent}L * {total_size}"
    )


def _semi_join(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of ``left`` (alias ``a``) that match a row of ``right`` (alias ``b``)."""
    return left.alias("a").join(right.alias("b").hint("merge"), condition, "left_semi")


def _find_near_duplicate_lines(
    lines: DataFrame, positions: DataFrame, docs: DataFrame, min_percent: int
) -> DataFrame:
    """Return the positions of the distinct lines that are near-duplicates of an earlier line."""
    is_candidate = _candidate_condition(min_percent)
    is_similar = _meets_similarity_threshold(min_percent)
    follows_candidate = is_candidate & (col("a.place") > col("b.place"))
    precedes_candidate = is_candidate & (col("a.place") < col("b.place"))

    # Most postings have no candidate match, so drop them before joining in positions and words.
    postings = _build_prefix_index(lines, min_percent)
    postings = settle(
        _semi_join(postings, postings, is_candidate & (col("a.line") != col("b.line")))
    )
    postings = settle(_prune_redundant_postings(postings).join(positions, "line"))
    words = _load_line_words(settle(postings.select("line", "place").distinct()), docs)

    def verify_matches(probes: DataFrame) -> DataFrame:
        candidates = _semi_join(postings, probes, precedes_candidate).join(
            words, "line"
        )
        matches = _semi_join(
            probes.join(words, "line"), candidates, follows_candidate & is_similar
        )
        return matches.select("line", "place")

    # Probe each line's rarest candidate word first, as this finds almost all near-duplicates.
    probes = settle(_semi_join(postings, postings, follows_candidate))
    rarest_probes = probes.groupBy("line").agg(F.min("word").alias("word"))
    rarest_probes = settle(probes.join(rarest_probes, ["line", "word"]))
    initial_matches = settle(verify_matches(rarest_probes))
    remaining_probes = probes.join(initial_matches, "line", "left_anti").join(
        rarest_probes, ["line", "word"], "left_anti"
    )
    return initial_matches.unionByName(verify_matches(settle(remaining_probes))).select(
        "place"
    )


def _prune_redundant_postings(postings: DataFrame) -> DataFrame:
    """Drop the postings of any word whose posting list has the same lines as a rarer word's."""
    signature_aggs = {
        "count": count("*"),
        "lowest": F.min("line"),
        "digest": bit_xor(xxhash64("line")),
    }
    signatures = postings.groupBy("word").agg(
        *[expr.alias(name) for name, expr in signature_aggs.items()]
    )
    rarest_words = signatures.groupBy(*signature_aggs).agg(F.min("word").alias("word"))
    return postings.join(
        settle(rarest_words.select("word")).hint("merge"), "word", "left_semi"
    )


def _load_line_words(target_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Reload the ``words`` of the given lines from their source documents."""
    lines = _explode_lines(
        prefilter_by_ids(docs, target_lines.select("place.document.doc_id"))
    )
    matched_lines = (
        lines.join(lookup_table(target_lines), "place")
        .select("line", "content")
        .distinct()
    )
    words = array_except(split("content", " "), array(lit("")))
    return settle(matched_lines.select("line", words.alias("words"))).hint("merge")


def _remove_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Remove the lines at the given positions from their documents."""
    doc_key_col = temp_column_name()
    line_numbers_col = temp_column_name()
    removals_by_doc = positions.groupBy(col("place.document").alias(doc_key_col)).agg(
        sort_array(collect_set("place.number")).alias(line_numbers_col)
    )
    joined = docs.join(
        lookup_table(removals_by_doc), _document_key() == col(doc_key_col), "left"
    )

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), F.size(lines) - 1), line_numbers_col),
            lambda line_number: lines[line_number],
        )

    # Wrap the split in a single-element array so it runs once, not once per remaining line.
    remaining_lines = transform(array(split("text", "\n")), filter_lines)[0]
    text = when(col(line_numbers_col).isNull(), col("text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    removed_lines = coalesce(line_numbers_col, array().cast("array<int>"))
    cleaned = joined.withColumns({"text": text, "removed_lines": removed_lines})
    return cleaned.drop(doc_key_col, line_numbers_col)
