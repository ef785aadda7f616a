"""Credential detection tests. All keys, passwords and hosts are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from ledgercheck.llm.credentials import find_credentials
from tests.llm.samples import make_documents

ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 3
OPAQUE_SECRET = "madeUp0/" * 5
HEX_TOKEN = "0123abcd" * 4

CASES = {
    OPAQUE_SECRET: [],
    f"{ACCESS_KEY_ID} and then {OPAQUE_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("opaque", OPAQUE_SECRET),
    ],
    f"{OPAQUE_SECRET}{' ' * 200}{ACCESS_KEY_ID}": [
        ("opaque", OPAQUE_SECRET),
        ("access", ACCESS_KEY_ID),
    ],
    f"{OPAQUE_SECRET}{' ' * 201}{ACCESS_KEY_ID}": [("access", ACCESS_KEY_ID)],
    f"{ACCESS_KEY_ID}\n \n{OPAQUE_SECRET}": [("access", ACCESS_KEY_ID)],
    "user = ann\nhost = db.example.com": [],
    "pwd: ab!": [],
    "[a]\nuser = ann\n[b]\npwd = ab!": [],
    "😀 DB_USER=ann\nDB_PWD=ab!\nhost=db.example.com:54": [
        ("user", "ann"),
        ("password", "ab!"),
        ("endpoint", "db.example.com:54"),
    ],
    "sql://ann:s3cr@db.example.com/x": [
        ("url_user", "ann"),
        ("url_password", "s3cr"),
        ("endpoint", "db.example.com"),
    ],
    f"see https://example.com/{OPAQUE_SECRET}": [],
    "password='abcdef' at http://example.com": [
        ("assign", "abcdef"),
        ("endpoint", "example.com"),
    ],
}


@pytest.fixture(scope="module")
def found(spark):
    return (
        find_credentials(make_documents(spark, list(CASES))).orderBy("start").collect()
    )


@pytest.mark.parametrize("doc_id, text", list(enumerate(CASES)))
def test_weak_matches_require_nearby_supporting_match_in_same_scope(
    found, doc_id, text
):
    matches = [
        (match.kind, text[match.start : match.end])
        for match in found
        if match.doc_id == doc_id
    ]
    assert matches == CASES[text]


def summarize_credential_spans(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (match.start(), rule_index, f"{name}:{match.start()}:{match.end()}")
        for rule_index, (name, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        *counts,
        sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest(),
    )


def test_empty_input(documents):
    assert find_credentials(documents([])).isEmpty()
