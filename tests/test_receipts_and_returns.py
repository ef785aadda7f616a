import pytest

from ledgercheck.operators import receipts as receipt_operators
from ledgercheck.plans import receipts, returns
from tests.compare import sorted_column_values
from tests.samples import at, document, make_header, make_billing_line, money


def make_receipt(receiving_code, *reservation_numbers):
    reservations = [{"reservation_number": number} for number in reservation_numbers]
    return {"receiving_code": receiving_code, "reservations": reservations}


def make_storage_document(bb_id, charge_type, reference_code):
    charge = {
        "wsc_code": f"W{bb_id}",
        "wsc_type": charge_type,
        "reference_code": reference_code,
    }
    return document(bb_id, storage_charge=charge)


def test_each_receipt_line_joins_every_matching_charge(spark, source):
    source_dir = source(
        inbound_receipts=[make_receipt("V1", "R1", "R1"), make_receipt("R1")],
        billing_documents=[
            make_storage_document(1, 1, "V1"),
            make_storage_document(2, 2, "R1"),
        ],
    )
    assert (
        sorted_column_values(receipts.charged_receipts(spark, source_dir), "wsc_code")
        == ["W1"] * 2 + ["W2"] * 4
    )


@pytest.mark.parametrize(
    ("keep_repeats", "lines"), [(False, ["R2"]), (True, ["R1", "R1", "R2"])]
)
def test_duplicate_uncharged_lines_are_included_only_when_requested(
    spark, source, keep_repeats, lines
):
    source_dir = source(inbound_receipts=[make_receipt("V1", "R1", "R1", "R2")])
    uncharged_df = receipts.uncharged_receipts(
        spark, source_dir, keep_repeats=keep_repeats
    )
    assert sorted_column_values(uncharged_df, "reservation_number") == lines


def test_receipt_tables_are_unchanged_when_second_table_fails(
    spark, messy, empty, output, published, monkeypatch
):
    receipts.uncharged_receipts(spark, messy, output, keep_repeats=True)
    monkeypatch.setattr(receipt_operators, "uncharged_receipts", None)
    with pytest.raises(TypeError):
        receipts.uncharged_receipts(spark, empty, output)

    charged_codes = set(
        sorted_column_values(published("charged_receipts"), "receiving_code")
    )
    uncharged_codes = set(
        sorted_column_values(published("uncharged_receipts"), "receiving_code")
    )
    assert charged_codes.isdisjoint(uncharged_codes)
    assert charged_codes | uncharged_codes == {f"V{number}" for number in range(60)}


def test_shared_refund_is_allocated_without_rounding_loss(
    spark, source, many_partitions
):
    source_dir = source(
        inbound_receipts=[
            make_receipt(f"V{number:02}", "R1", "R1") for number in range(30)
        ],
        billing_documents=[make_storage_document(1, 2, "R1")],
        billing_lines=[make_billing_line(1, 1, "-1.00")],
    )
    shares_df = receipts.shared_container_fee_allocation(spark, source_dir).orderBy(
        "receiving_code"
    )
    assert [row.share for row in shares_df.collect()] == [money("-0.04")] * 10 + [
        money("-0.03")
    ] * 20


@pytest.mark.parametrize(("by_currency", "totals"), [(False, [7]), (True, [3, 4])])
def test_return_fee_totals_also_publishes_fee_breakdown(
    spark, source, output, published, by_currency, totals
):
    source_dir = source(
        return_orders=[{"asro_code": "R1", "asro_add_time": at("2020-01-31")}],
        ledger_orders=[make_header("R1", "2020-01-31", business_type="as")] * 2,
        billing_documents=[document(1, "R1", "2020-01-01", ds_code="as")],
        billing_lines=[
            make_billing_line(1, 1, 1),
            make_billing_line(2, 1, 2),
            make_billing_line(3, 1, 4, currency_code="EUR"),
        ],
    )
    totals_df = returns.return_fee_totals(
        spark, source_dir, output, by_currency=by_currency
    )
    assert sorted_column_values(totals_df, "bi_amount") == totals
    assert sorted_column_values(published("return_fees_by_type"), "bi_amount") == [
        1,
        2,
        4,
    ]


def test_unparseable_charge_is_quarantined_with_raw_value(
    spark, source, output, published
):
    amounts = dict.fromkeys(
        ["customer_amount", "total_amount", "charged_amount"], "3.1"
    )
    valid_row = dict(
        amounts, list_name="charges", return_number=" r1", order_add_time="2020/01/05"
    )
    source_dir = source(
        return_checks=[valid_row, valid_row | {"total_amount": " 3,10"}]
    )
    returns.return_charge_list_import(spark, source_dir, output)

    assert sorted_column_values(published("return_charges"), "return_number") == ["R1"]
    (quarantined_row,) = published("return_charges_quarantine").collect()
    assert (quarantined_row.total_amount, quarantined_row.original.total_amount) == (
        None,
        " 3,10",
    )
