"""Tests for the token store's file layout and token IDs, using tokenizers as the reference."""

from __future__ import annotations

import random
import struct
import zlib
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from airlake.llm import queries, token_store
from airlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.llm.test_bpe import EDGE_CASE_CHARACTERS
from tests.support import assert_same_rows, get_sample_data_dir, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def write(
    docs_df, output_dir: str, tokenizer_name: str = queries.WORD_TOKENIZER, **options
) -> None:
    token_store.write_tokens(
        docs_df, output_dir, resolve_tokenizer_path(tokenizer_name), end_id=1, **options
    )


@pytest.mark.parametrize(
    "name, by_chunk",
    [
        (queries.WORD_TOKENIZER, True),
        ("byte_bpe_50k.json", True),
        (queries.WORD_TOKENIZER, False),
    ],
)
def test_stored_ids_match_full_text_encoding(spark, folder, name, by_chunk):
    rng = random.Random(1)
    characters = EDGE_CASE_CHARACTERS + "{ }Σ́"
    random_rows = [
        (doc_id, "".join(rng.choices(characters, k=60))) for doc_id in range(500)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *random_rows]
    write(
        with_conflicting_columns(corpus(spark, rows), "ids", "n_tokens"),
        folder,
        name,
        by_chunk=by_chunk,
    )
    expected = zip(rows, reference_token_ids(name, [text for _, text in rows]))
    assert_same_rows(
        token_store.read_tokens(spark, folder),
        [(row[0], len(ids), ids) for row, ids in expected],
    )


def test_edge_case_documents_have_contiguous_offsets(spark, folder):
    with settings(spark, NO_COALESCE_CONF):
        write(corpus(spark, EDGE_CASE_DOCUMENTS), folder)
    catalogue = sorted(
        token_store.read_token_catalogue(spark, folder).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in catalogue] == [
        None,
        None,
        -9,
        -8,
        -7,
        -6,
        -6,
        -5,
        -5,
        -3,
        -2,
        -1,
    ]
    end_offsets = [row.start + row.n_tokens for row in catalogue]
    assert [row.start for row in catalogue] == [0, *end_offsets[:-1]]


def test_empty_input_round_trips(spark, folder):
    write(corpus(spark, []), folder)
    assert token_store.read_token_catalogue(spark, folder).collect() == []


def test_stripes_are_read_in_parallel_and_pruned_by_their_indexes(spark, folder):
    texts = [generate_text(seed, 10) for seed in range(500)]
    docs_df = corpus(spark, [(2 * i, texts[i % 500]) for i in range(20_000)])
    write(docs_df, folder, stripe_bytes=2**16)
    files = [orc.ORCFile(path) for path in sorted(Path(folder).glob("*.orc"))]
    doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(0, 40_000, 2))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        partition_ids_df = token_store.read_tokens(spark, folder).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > len(files)

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = token_store.read_tokens(spark, folder).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(20_000) <= token_store.ROWS_PER_INDEX_ENTRY
    # This ID is absent but within a row group's min/max range, so only a Bloom filter can skip it.
    assert count_scanned_rows(20_001) == 0


def test_query_lists_every_stored_document(spark):
    rows = sorted(load_sample_documents())
    expected = []
    offset = 0
    for row, ids in zip(
        rows, reference_token_ids(queries.WORD_TOKENIZER, [text for _, text in rows])
    ):
        expected.append(
            (row[0], offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            queries.stored_tokens(spark, get_sample_data_dir("sf0.01")), expected
        )
