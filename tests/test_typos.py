import random

from ledgercheck.operators.typos import suggest_tracking_numbers
from tests.compare import to_multiset, explain_plan
from tests.samples import make_dataframe

ALPHABET = "a \N{GRINNING FACE}"


def generate_typos(tracking_number):
    """Yield (variant, edit type) for every single-edit variant of a tracking number."""
    for position in range(len(tracking_number) + 1):
        prefix, suffix = tracking_number[:position], tracking_number[position:]
        yield from ((prefix + char + suffix, "extra") for char in ALPHABET)
        if suffix:
            yield from ((prefix + char + suffix[1:], "changed") for char in ALPHABET)
            yield prefix + suffix[1:], "dropped"
            yield prefix + suffix[:2][::-1] + suffix[2:], "swapped"


def test_suggestions_match_brute_force_results(spark):
    rng = random.Random(7)

    def generate_tracking_numbers(count):
        return [
            "".join(rng.choices(ALPHABET, k=rng.randint(2, 6))) for _ in range(count)
        ]

    known_numbers = generate_tracking_numbers(150)
    entered_numbers = generate_tracking_numbers(300)
    return_rows = [
        {"asro_code": str(n), "tracking_no": text}
        for n, text in enumerate([*known_numbers, None])
    ]
    check_rows = [
        {"tracking_number": text}
        for text in [*entered_numbers, None, "pasted text " * 100_000]
    ]
    expected = {
        (variant, str(code), tracking_number, edit_type)
        for code, tracking_number in enumerate(known_numbers)
        for variant, edit_type in generate_typos(tracking_number)
        if variant in entered_numbers
        and variant not in known_numbers
        and len(variant) >= 4
    }
    suggestions_df = suggest_tracking_numbers(
        make_dataframe(spark, "return_checks", check_rows),
        make_dataframe(spark, "return_orders", return_rows),
        min_length=4,
    )
    assert {edit_type for *_, edit_type in expected} == {
        "extra",
        "changed",
        "dropped",
        "swapped",
    }
    assert to_multiset(suggestions_df) == to_multiset(expected)


def test_long_tracking_numbers_match_without_shuffling_variants(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tracking_number = "".join(random.Random(1).choices("0123456789", k=10_000))
    checks_df = make_dataframe(
        spark,
        "return_checks",
        [{"tracking_number": tracking_number[:-9] + "x" + tracking_number[-8:]}],
    )
    returns_df = make_dataframe(
        spark, "return_orders", [{"asro_code": "R1", "tracking_no": tracking_number}]
    )
    suggestions_df = suggest_tracking_numbers(checks_df, returns_df)
    assert [(row.asro_code, row.slip) for row in suggestions_df.collect()] == [
        ("R1", "changed")
    ]
    exchanges = [
        node
        for node in explain_plan(suggestions_df, "formatted").split("\n\n")
        if ") Exchange" in node
    ]
    assert exchanges and not any("rest#" in node for node in exchanges)
    assert not any("entry#" in node and "tracking_n" in node for node in exchanges)
