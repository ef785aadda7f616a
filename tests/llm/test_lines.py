from collections import defaultdict
from random import Random

import duckdb
import pytest
from ledgercheck.llm.lines import dedup_lines
from tests.compare import to_multiset
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

LINES = [
    "A shared footer line",
    " \ta SHARED footer LINE\r",
    " a shared footer line",
    "Élan is not élan here",
    "élan is not élan HERE",
    "élan is not élan here\x0b\x0c",
    "ninechars",
    "exactly 10",
    "😀😀😀😀😀",
    "",
]


def reference_deduplicate_lines(rows, min_documents=2):
    def normalize(line):
        return line.encode().strip().lower().decode()

    rows = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    min_doc_id_by_line = {
        line: min(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or min_doc_id_by_line.get(normalize(x), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_mixed_texts():
    rng = Random(3)
    pool = LINES + [random_text(seed, 4) for seed in range(80)]
    return [
        "\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(60)
    ] + EDGE_CASE_TEXTS


def summarize_result(result):
    return to_multiset(result.select("row.doc_id", "row.text", "n_lines", "n_dropped"))


@pytest.mark.parametrize("min_documents", [2, 3])
def test_matches_brute_force(documents, many_partitions, min_documents):
    texts = make_mixed_texts()
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "other text\n" + LINES[0]),
        (None, LINES[0]),
    ]
    rows.append(
        (-1, "\n".join([LINES[0], LINES[1], "twice in one text", "twice in one text"]))
    )
    result = dedup_lines(documents(rows), min_documents=min_documents)
    assert summarize_result(result) == to_multiset(
        reference_deduplicate_lines(rows, min_documents)
    )
    assert result.select("row.*").columns == documents([]).columns


def test_deduplicates_long_text_without_truncation(documents):
    lines = [f"line number {number}" for number in range(100_000)]
    rows = [(1, "\n".join(lines[1::2])), (2, "\n".join(lines))]
    assert summarize_result(dedup_lines(documents(rows))) == to_multiset(
        reference_deduplicate_lines(rows)
    )


def test_empty_input(documents):
    assert dedup_lines(documents([])).isEmpty()
