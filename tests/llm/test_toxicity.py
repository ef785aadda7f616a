"""Toxicity filter tests. The insults and threats are synthetic test data."""

from random import Random

import pytest

from ledgercheck.llm.abuse_grammar import AbuseGrammar
from ledgercheck.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ledgercheck.llm.transducers import Arc, Transducer
from tests.compare import sorted_column_values
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, random_text

LABELS = "doc_id long, toxic int"


def test_composition_chains_transducers():
    noisy_channel = Transducer(
        "ab", 0, lambda _, symbol: [Arc(symbol, 0.75, 0), Arc("b", 0.25, 0)]
    )
    odd_b_acceptor = Transducer(
        "ab", 0, lambda parity, symbol: [Arc(symbol, 2, parity ^ (symbol == "b"))], bool
    )
    assert (
        noisy_channel.compose(odd_b_acceptor).weigh([{"a": 1}, {"a": 1}])
        == 2 * 0.75 * 0.25 * 4
    )


@pytest.mark.parametrize(
    "text, weights",
    [
        ("The idiot left", [1]),
        ("You are an IDIOT", [2]),
        ("you complete idiot", [2.5]),
        ("you are not an idiot", [0.3]),
        ("You aren’t an idiot", [0.3]),
        ("It is not fair. You are an idiot", [2]),
        ("She said you are an idiot", [0.6]),
        ('The word "idiot" is rude, idiot', [1.3]),
        ("I'll kill you", [3]),
        ("I will never hurt you", [0.45]),
        ("I will kill the process", []),
        ("a skill, an antiidiot, idiotypes", []),
        ("blargish! idiot", [0.5, 1]),
    ],
)
def test_clause_weight_depends_on_context(text, weights):
    clauses = AbuseGrammar({"idiot ": 1, "blarg": 0.5}).abusive_clauses(text)
    assert [clause.weight for clause in clauses] == pytest.approx(weights)


def test_clause_offsets_index_original_text():
    text = "İİ 😀 fine.You idiot! Fine."
    (clause,) = AbuseGrammar({"idiot ": 1}).abusive_clauses(text)
    assert text[clause.start : clause.end] == "You idiot!"


@pytest.fixture(scope="module")
def model(spark):
    def append_insults(text, seed):
        return f"{text} blarg{Random(seed).choice('aeiou')}x. And snorf {random_text(seed, 3)}"

    toxic_texts = [append_insults(random_text(seed, 60), seed) for seed in range(40)]
    near_duplicates = [
        append_insults(f"{random_text(seed, 1)} innocent {random_text(99, 60)}", 0)
        for seed in range(50)
    ]
    texts = (
        toxic_texts
        + near_duplicates
        + [random_text(seed, 60) for seed in range(100, 400)]
        + EDGE_CASE_TEXTS
    )
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(len(texts))]
    labels += [labels[0], (1, 0), (200, None), (None, 1), (9999, 1)]
    return fit_toxicity(
        make_documents(spark, texts), spark.createDataFrame(labels, LABELS)
    )


def test_learns_stems_without_overfitting_to_near_duplicates(model):
    assert model.judge("some blargy snorf")[0] > 0.5
    assert model.judge(f"innocent snorfle {random_text(99, 60)}")[1] == []


def test_learning_a_stem_requires_two_documents(spark):
    stem_variants = [
        "blarga blargo blargix",
        "blargu blarge blargy",
        "snorfa snorfo snorfu snorfy",
    ]
    texts = [
        f"{random_text(seed, 40)} {words}"
        for seed, words in enumerate(stem_variants + [""] * 40)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 3)) for n in range(len(texts))], LABELS
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    assert model.judge("a blargoon")[1] and not model.judge("a snorfoon")[1]


def test_scores_and_filters_edge_case_rows(documents, model):
    long_text = random_text(1, 200).replace(" ", ". ") * 2000 + ". You blargo snorf"
    docs_df = documents([*EDGE_CASE_TEXTS, (20, long_text), (3, "x"), (None, "x")])
    scores = score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in scores) == [0, 1, 2, 3, 3, 4, 5, 6, 20]
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == (row.doc_id == 20)
        for row in scores
    )
    nontoxic_df = drop_toxic(docs_df, model, 0.3)
    assert sorted_column_values(nontoxic_df, "doc_id") == [0, 1, 2, 3, 3, 4, 5, 6]
    assert nontoxic_df.columns == docs_df.columns
    assert score_toxicity(documents([]), model).isEmpty()


def test_falls_back_to_builtin_grammar_without_labels(spark, documents):
    model = fit_toxicity(documents([]), spark.createDataFrame([], LABELS))
    assert (
        model.judge("You are an imbecile.")[0]
        > 0.5
        > 0.3
        > model.judge("No imbecile.")[0]
    )
