"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_data_dir

Document = tuple[int | None, str | None]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, with little vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_replacements: int) -> str:
    """Replace the given number of randomly chosen words with random ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = generate_text(rng.randrange(10**9), 1)
    return " ".join(words)


# Covers nulls, empty and blank text, a duplicate row, a duplicate ID, Unicode and very long text.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\n "),
    (None, generate_text(-4, 30)),
    (None, None),
    (-5, generate_text(1005, 30)),
    (-5, generate_text(1005, 30)),
    (-6, generate_text(1006, 30)),
    (-6, generate_text(1007, 30)),
    (-7, "É ß ΣΑΣ 測試　🙂\x00é\x1f\r\n  İ's 12.5, {  } { } <|endoftext|>"),
    (-8, generate_text(1008, 60_000)),
    (-9, "a" * 3_000),
]


def corpus(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def create_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in labels]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))


def load_sample_documents(scale_factor: str = "sf0.01") -> list[Document]:
    table = pq.read_table(f"{get_sample_data_dir(scale_factor)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
