"""Benchmark decontamination tests. All benchmark questions are synthetic."""

from random import Random

import pytest

from ledgercheck.llm import decontamination
from ledgercheck.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    summarize_leaks,
)
from ledgercheck.llm.templates import SLOT_BITS, Slot, encode_tokens
from tests.compare import sorted_column_values
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, random_text

TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. On the way home {} walks {} {} more."
    " How far has {} walked in all?"
)
QUESTION = TEMPLATE.format("Anna", 5, "km", "Ben", "Anna", 2.5, "km", "she")
RENAMED = TEMPLATE.format("Omar", "twelve", "miles", "Lea", "Omar", 7, "miles", "he")
LONG_ITEM = random_text(1, 60)
SHORT_ITEM = "Which river flows through Oxbury?"
ITEMS = [
    (3, QUESTION),
    (1, QUESTION),
    (2, LONG_ITEM),
    (None, SHORT_ITEM),
    (4, None),
    (5, "Yes"),
]

LEAKS = [
    QUESTION,
    RENAMED,
    QUESTION.upper().replace(" ", "!! "),
    QUESTION.lower().replace(" ", "\n"),
    QUESTION.replace("On the way", "On the long way"),
    f"{QUESTION} {RENAMED}",
    " ".join(LONG_ITEM.split()[20:33]),
    SHORT_ITEM.replace("Oxbury", "Elmford"),
]
CLEAN_TEXTS = [
    TEMPLATE.format("Omar", 3, "miles", "Lea", "Lea", 7, "miles", "she"),
    TEMPLATE.format("Omar", 3, "miles", "Lea", "Omar", 7, "hours", "he"),
    " ".join(LONG_ITEM.split()[20:32]),
    " ".join(Random(1).sample(LONG_ITEM.split(), 60)),
    "Yes",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr(
        "*", "0 AS hash"
    )


@pytest.fixture(scope="module")
def leaks(spark, benchmark):
    texts = [
        f"{random_text(2, 30)} {text} {random_text(3, 30)}"
        for text in LEAKS + CLEAN_TEXTS
    ]
    return (
        find_leaks(make_documents(spark, texts), benchmark)
        .orderBy("first_token")
        .collect()
    )


def test_encodes_numbers_names_and_units_as_slots():
    slots = [
        Slot(slot).name
        for slot in encode_tokens("If Éva has $1,200.5, OK 漢字") & SLOT_BITS
    ]
    assert slots == "NONE NAME NONE UNIT NUMBER NONE NONE NONE".split()
    assert (
        encode_tokens("straße, ΟΔΟΣ").tolist() == encode_tokens("STRASSE οδος").tolist()
    )


def test_detects_leaks_without_false_positives(leaks):
    assert {leak.doc_id for leak in leaks} == set(range(len(LEAKS)))


def test_scores_each_passage_independently(leaks):
    verbatim, renamed = (leak for leak in leaks if leak.doc_id == 5)
    assert verbatim[2:] == (1, 30, 1.0, 27, 0, 1.0)
    assert renamed[2:] == (1, 57, 1.0, 20, 7, 1.0)


def test_drop_contaminated_handles_edge_cases(documents, benchmark):
    long_text = f"{random_text(4, 500) * 1000} {RENAMED}"
    rows = [
        *EDGE_CASE_TEXTS,
        (20, long_text),
        (3, "x"),
        (21, QUESTION),
        (21, "clean"),
        (None, "x"),
    ]
    clean_df = drop_contaminated(documents(rows), benchmark)
    assert sorted_column_values(clean_df, "doc_id") == [0, 1, 2, 3, 3, 4, 5, 6, 21]
    assert clean_df.columns == documents([]).columns


def test_passage_shared_across_items_and_documents_is_scored_once(
    spark, documents, monkeypatch
):
    original_passages = decontamination._passages
    match_counts = []

    def spy_on_passages(matches, max_drift):
        match_counts.append(matches.count())
        return original_passages(matches, max_drift)

    monkeypatch.setattr(decontamination, "_passages", spy_on_passages)
    instruction, n_windows = random_text(0, 14), 7
    items = [(n, f"{instruction} {random_text(n, 20)}") for n in range(1, 31)]
    texts = [
        f"{random_text(100 + n, n)} {instruction} {random_text(200 + n, 9)}"
        for n in range(50)
    ]
    result = summarize_leaks(
        documents(texts), spark.createDataFrame(items, ["item_id", "text"])
    )
    assert [row["items"] for row in result.collect()] == [list(range(1, 31))] * 50
    assert match_counts == [len(items) * n_windows]


def test_empty_inputs(documents, benchmark):
    assert find_leaks(documents([]), benchmark).isEmpty()
    assert find_leaks(documents([QUESTION]), benchmark.limit(0)).isEmpty()
