from collections import Counter

import pytest
from ledgercheck.llm.language import identify_languages, fit_language_profiles
from tests.compare import to_multiset
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

# Synthetic languages. Two are identical to exercise tie-breaking.
TRAINING = {
    "aa": random_text(1, 300, "abcdeé"),
    "bb": random_text(2, 300, "defghЖ"),
    "cc": random_text(2, 300, "defghЖ"),
}


def build_ngram_profile(text, size):
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in text or ""
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_detect_language(text):
    doc_profile = build_ngram_profile(text, 40)
    if not doc_profile:
        return "und", 0.0

    def rank_distance(lang_profile):
        return sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 60
            for rank, ngram in enumerate(doc_profile)
        )

    min_distance, lang = min(
        (rank_distance(build_ngram_profile(sample, 60)), lang)
        for lang, sample in TRAINING.items()
    )
    return lang, 1 - min_distance / (60 * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *TRAINING.items(),
        (None, "without a language"),
        ("aa", None),
        ("dd", "123"),
    ]
    return fit_language_profiles(
        spark.createDataFrame(rows, "lang string, text string"), profile_size=60
    )


def test_matches_brute_force(documents, profiles):
    long_text = random_text(7, 2000, "abc") + " " + random_text(8, 60_000, "fghЖ")
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + ² _",
        random_text(5, 20, "ABCDÉ"),
        random_text(6, 9, "efghж"),
        long_text,
    ]
    rows = [*enumerate(texts), (8, texts[8])]
    result = identify_languages(
        documents([*rows, (None, "abc")]), profiles, document_grams=40
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, *reference_detect_language(text)) for doc_id, text in rows
    )
    assert [reference_detect_language(text)[0] for text in texts[-4:]] == [
        "und",
        "aa",
        "bb",
        "bb",
    ]


def test_empty_inputs(spark, documents, profiles):
    assert identify_languages(documents([]), profiles).isEmpty()
    empty_profiles = fit_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert to_multiset(
        identify_languages(documents(["some text"]), empty_profiles)
    ) == to_multiset([(0, "und", 0.0)])
