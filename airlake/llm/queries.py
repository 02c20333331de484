"""Queries that run the corpus operators on Parquet tables. Each takes ``(spark, data_dir)``.

Large outputs are returned as digests. The ``*_SQL`` constants are equivalent DuckDB queries that
the tests use as reference implementations.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    to_json,
    transform,
)

from airlake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    quality,
    secrets,
    token_store,
    toxicity,
    url_filter,
)
from airlake.llm.url_filter import Rule
from airlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from airlake.scratch import scratch_folder
from airlake.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_SCORE = 0.7

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of pattern-matched spans, and all spans."""
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    return secrets.find_secrets(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        *map(count_spans, secrets.PATTERN_KINDS),
        sha2(format_spans(filter_spans(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the maximum id and size of its exact-duplicate group."""
    return exact_dedup.find_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's near-duplicate group, using two-word shingles."""
    return near_dedup.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=2
    ).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    return _train_and_score(
        spark, data_dir, quality, "quality", held_out=_fold_id(4) == 2
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark passages found in each document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_overlaps"),
        to_json("overlaps").alias("overlaps"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back their offsets, lengths and checksums."""
    output_dir = scratch_folder(spark, "tokens")
    docs = _read_documents(spark, data_dir)
    token_store.write_tokens(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return token_store.read_token_catalogue(spark, output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    return _train_and_score(
        spark, data_dir, toxicity, "toxic", held_out=_fold_id(3) == 1
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_similar_lines(docs).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    classifier: ModuleType,
    label_col: str,
    held_out: Column,
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = classifier.train(
        docs, labels.select("doc_id", col(label_col).alias("label"))
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
