"""Turn a raw corpus into training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, data_dir)``. All but the last filter rows and preserve the input
schema. See `airlake.llm` for how null, empty, long and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from airlake.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from airlake.llm.corpus import text_or_empty
from airlake.llm.queries import MULTILINGUAL_RANKS
from airlake.llm.vocabularies import resolve_tokenizer_path
from airlake.scratch import scratch_folder
from airlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Keep all rows if none are labeled."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return quality.remove_junk(docs, quality.train(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ID. Null text is treated as empty."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and whether it round-trips losslessly."""
    vocabulary = bpe.load_vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
