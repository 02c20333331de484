"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import base64
import hashlib
import random
import string
import uuid

import pytest

from airlake.llm import queries, secrets
from airlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, corpus, with_conflicting_columns
from tests.support import assert_same_rows

HEX_STRING = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scan(spark):
    ranks = read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    return lambda docs_df: secrets.find_secrets(docs_df, ranks)


@pytest.fixture
def spans_in(spark, scan):
    def find_spans(texts, kinds=secrets.KINDS):
        rows = scan(corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
        return [
            [tuple(span) for span in row.secrets if span.kind in kinds] for row in rows
        ]

    return find_spans


def test_pattern_boundary_cases(spans_in):
    cases = {
        '🙂 API_key\' : "abc.de" x': [("assign", 2, 20)],
        "passwd=abcde": [],
        # The too-short match consumes its value, so no other match can start inside it.
        "secret=token: abcdefgh": [],
        "toKen=abcdefgh": [],
        "token\t= abcdefgh": [],
        "AKIA" + "A" * 15: [],
        "xAKIA" + "A" * 16 + "a": [("access", 1, 21)],
        HEX_STRING[1:]: [],
        f"token={HEX_STRING}G": [("assign", 0, 31), ("hex", 6, 30)],
    }
    assert spans_in(cases, secrets.PATTERN_KINDS) == list(cases.values())


def test_detects_random_strings_from_their_tokens(spans_in):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    keys += [base64.b64encode(rng.randbytes(size)).decode() for size in (20, 32, 5_000)]
    detected_spans = spans_in([f"use {key} here" for key in keys])
    hits = [
        spans == [("random", 4, 4 + len(key))]
        for key, spans in zip(keys, detected_spans)
    ]
    assert sum(hits[:100]) >= 97 and all(hits[100:])


@pytest.mark.parametrize("case", [str.lower, str.upper])
def test_distinguishes_single_case_keys_from_words(spans_in, case):
    rng = random.Random(1)
    keys = [
        case("".join(rng.choices(string.ascii_lowercase, k=32))) for _ in range(100)
    ]
    keys += [case("xkqz-vbnw-pljd-qrtm-hgfz"), "".join(keys)]
    hits = [
        spans == [("random", 0, len(key))] for key, spans in zip(keys, spans_in(keys))
    ]
    assert sum(hits[:100]) >= 95 and all(hits[100:])
    words = [
        "donaudampfschifffahrtsgesellschaft",
        "max_rows_per_file_in_version",
        "q" * 30,
    ]
    assert spans_in(map(case, words)) == [[]] * len(words)


def test_digests_and_identifiers_are_not_flagged_as_random(spans_in):
    non_secrets = [
        hashlib.sha1(b"x").hexdigest(),
        hashlib.sha256(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        f"orders/{uuid.UUID(int=random.Random(1).getrandbits(128))}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "12345678901234567890123",
        "AbstractSingletonProxyFactoryBean",
        "max_rows_per_file_in_2024_version",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/local/lib/python3/site-packages",
    ]
    assert spans_in(non_secrets, ["random"]) == [[]] * len(non_secrets)


def test_redact_merges_overlapping_secrets(spark, scan):
    rows = [(1, f"é token={HEX_STRING} and {HEX_STRING}."), (2, "nothing"), (3, None)]
    redacted_df = secrets.redact(scan(corpus(spark, rows)), "#").select(
        "doc_id", "text"
    )
    assert_same_rows(redacted_df, [(1, "é # and #."), (2, "nothing"), (3, None)])


def test_scans_edge_case_documents_without_truncation(spark, scan):
    long_text = "word " * 500_000 + "password=hunter22"
    docs_df = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, (1, long_text)]), "secrets", "kind"
    )
    expected_offsets = {-9: [0], 1: [2_500_000]}
    expected = [
        (doc_id, expected_offsets.get(doc_id, []), "extra")
        for doc_id, _ in [*EDGE_CASE_DOCUMENTS, (1, "")]
    ]
    assert_same_rows(scan(docs_df).select("doc_id", "secrets.start", "kind"), expected)
    assert scan(corpus(spark, [])).collect() == []


def test_query_hashes_only_pattern_matches(spark, tmp_path):
    rows = [(1, f"token={HEX_STRING} q8Zr3XvT0bN7kLw2YcH5mJ9d"), (2, None)]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:0:30,hex:6:30"
    assert_same_rows(
        queries.secret_scan(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"{pattern_spans},random:31:55",
                1,
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
        ],
    )
