from collections import defaultdict

import pytest

from ledgercheck.plans import accounts, monitors
from tests.samples import (
    make_bill,
    make_current_balance,
    document,
    make_flow,
    make_header,
    make_billing_line,
    write_tables,
)

# Each account has a billed balance of 100 and one valid debit of 10. Each case lists its additional
# flows, current balance, and expected (cause, effect) pairs. An invalid currency produces two
# differences: one in the recorded currency and one in the correct currency.
CASES = {
    "reconciles": ([], 90, []),
    "delivered twice": ([make_flow(1, 5)] * 2, 85, [("doubled", -5)]),
    "headerless": ([make_flow(1, 5, order_number="K9")], 85, [("no_open_header", 5)]),
    "filed late": ([make_flow(1, 5, shard="202012")], 85, [("other_month", 5)]),
    "already billed": (
        [make_flow(1, 5, "2020-10-01", shard="202011")],
        90,
        [("not_due", -5)],
    ),
    "posted twice": ([make_flow(1, 5), make_flow(2, 5)], 85, [("double_posting", -5)]),
    "one of two undated": (
        [make_flow(1, 5, None), make_flow(2, 7, None)],
        83,
        [("undated", 7)],
    ),
    "an equal pair": (
        [make_flow(n, 5, None) for n in (1, 2, 3)],
        80,
        [("undated", 5)] * 2,
    ),
    "not one flow twice": ([make_flow(1, 5, None)], 80, [("unexplained", 10)]),
    "one rather than two": (
        [make_flow(n, n, None) for n in (2, 3, 5)],
        85,
        [("undated", 5)],
    ),
    "a mixed pair": (
        [
            make_flow(1, 5, currency_code="usd"),
            make_flow(2, 7, "2020-11-04 00:30"),
            make_flow(3, 1, None),
        ],
        78,
        [("cutoff", 7), ("other_currency", -5), ("other_currency", 5)],
    ),
    "two whole causes": (
        [
            make_flow(1, 1, None),
            make_flow(2, 2, None),
            make_flow(3, 4, currency_code=None),
        ],
        83,
        [("other_currency", -4), ("other_currency", 4), ("undated", 1), ("undated", 2)],
    ),
    "three of four": (
        [make_flow(n, amount, None) for n, amount in enumerate((1, 2, 4, 50), 1)],
        83,
        [("undated", 1), ("undated", 2), ("undated", 4)],
    ),
    "lost fee": ([], 87, [("not_posted", 3)]),
    "without balance": ([], None, [("no_balance", 90)]),
    "partly explained": (
        [make_flow(1, 5)] * 2,
        84,
        [("doubled", -5), ("unexplained", 1)],
    ),
}


@pytest.fixture(scope="module")
def explained(spark, tmp_path_factory):
    flows, balances = [], []
    for case_index, (name, (extra_flows, balance, _)) in enumerate(CASES.items()):
        account_keys = {"account_code": name, "customer_code": name}
        for row in [make_flow(0, 10), *extra_flows]:
            flows.append(
                row | account_keys | {"flow_id": case_index * 10 + row["flow_id"]}
            )
        balances += [
            make_bill(case_index, 100, account_code=name),
            make_current_balance(balance, account_code=name),
        ]
    source_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        ledger_flows=flows,
        ledger_orders=[make_header(), make_header(time="2020-11-01")],
        ledger_balances=balances,
        billing_documents=[document(1, "K7")],
        billing_lines=[make_billing_line(1, 1, 3, customer_code="lost fee")],
    )
    return accounts.balance_difference_explanation(spark, source_dir).collect()


@pytest.mark.parametrize("name", CASES)
def test_detects_injected_fault(explained, name):
    account_rows = [
        row
        for row in explained
        if row.account_code == name and row.finding != "suspect"
    ]
    assert sorted((row.cause, row.effect) for row in account_rows) == CASES[name][2]


@pytest.mark.parametrize(
    "name, findings",
    [
        ("delivered twice", ["fact"]),
        ("three of four", ["match"] * 3),
        ("an equal pair", ["ambiguous_match"] * 2),
        ("not one flow twice", ["remainder", "suspect"]),
    ],
)
def test_findings_report_confidence_level(explained, name, findings):
    assert (
        sorted(row.finding for row in explained if row.account_code == name) == findings
    )


@pytest.mark.parametrize("tables", ["extract", "messy"])
def test_effects_sum_to_each_balance_difference(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    differences = {
        (row.account_code, row.currency_code, row.dif_amount): row.dif_amount
        for row in monitors.balance_reconciliation(spark, source_dir).collect()
    }
    effects = defaultdict(int)
    for row in accounts.balance_difference_explanation(spark, source_dir).collect():
        effects[row[:3]] += row.effect * (row.finding != "suspect")
    assert effects == differences
