"""Small source tables for tests. All codes, names and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgercheck.sources.schemas import SOURCE_SCHEMAS, schema_of


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def money(text: str | int | None) -> Decimal | None:
    return None if text is None else Decimal(text).quantize(Decimal("0.01"))


def make_flow(
    flow_id: int, amount="1", time: str | None = "2020-10-20", **overrides
) -> dict:
    """Build a ledger flow row, defaulting to an open debit in the monthly shard for `time`."""
    return {
        "flow_id": flow_id,
        "shard": f"{at(time):%Y%m}" if time else "202010",
        "serial_number": f"S{flow_id}",
        "account_code": "A1",
        "customer_code": "C1",
        "order_number": "K1",
        "currency_code": "USD",
        "charge_type": 0,
        "flow_type": 1,
        "types_of_fee": "SHIP",
        "amount": money(amount),
        "add_time": at(time),
    } | overrides


def make_header(
    order_number: str | None = "K1", time: str = "2020-10-20", **overrides
) -> dict:
    return {
        "order_number": order_number,
        "shard": f"{at(time):%Y%m}",
        "business_type": "so",
        "charge_type": 0,
        "currency_code": "USD",
        "add_time": at(time),
        "order_add_time": at(time),
    } | overrides


def make_bill(
    bill_id: int, balance, period_end: str = "2020-10-18", **overrides
) -> dict:
    approved_bill = {"kind": "bill", "bill_id": bill_id, "examine_status": 1}
    return (
        make_current_balance(balance)
        | approved_bill
        | {"period_end": at(period_end)}
        | overrides
    )


def make_current_balance(balance, **overrides) -> dict:
    account = {"account_code": "A1", "currency_code": "USD"}
    return account | {"kind": "current", "balance": money(balance)} | overrides


def make_order(
    order_id: int, code: str | None = "K1", ship_time: str = "2020-11-02", **overrides
) -> dict:
    return {
        "order_id": order_id,
        "order_code": code,
        "customer_code": "C1",
        "warehouse_id": 1,
        "order_status": 8,
        "order_type": 1,
        "add_time": at(ship_time),
        "operation": {"ship_time": at(ship_time)},
    } | overrides


def document(
    bb_id: int, code: str | None = "K1", time: str = "2020-10-20", **overrides
) -> dict:
    return {
        "bb_id": bb_id,
        "ds_code": "so",
        "bb_status": "y",
        "warehouse_id": 1,
        "bb_charge_time": at(time),
        "bb_refer_code": code,
    } | overrides


def make_billing_line(bi_id: int, bb_id: int, amount="1", **overrides) -> dict:
    return {
        "bi_id": bi_id,
        "bb_id": bb_id,
        "customer_code": "C1",
        "ft_code": "SHIP",
        "bi_amount": money(amount),
        "create_currency_code": "USD",
        "currency_code": "USD",
    } | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema_of(table_name)))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema_of(table_name)
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory as Parquet. Tables are empty unless rows are given."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


class RandomDataGenerator:
    """Generate random rows with low-cardinality values to force key collisions, nulls in every
    nullable column, and timestamps on and around the boundaries used by the jobs."""

    DAYS = (
        "2020-01-01 2020-01-15 2020-01-31 2020-06-01 2020-06-17 2020-07-01 2020-07-10 2020-07-11 "
        "2020-07-16 2020-07-17 2020-08-06 2020-09-01 2020-09-05 2020-09-20 2020-09-30 2020-10-01 "
        "2020-10-04 2020-10-18 2020-10-22 2020-10-28 2020-10-29 2020-11-01 2020-11-02 2020-11-02 "
        "2020-11-03 2020-11-03 2020-11-04"
    ).split()
    OFFSETS = (0, 0, 0, -0.000001, 0.000001, 300, 300.000001, 900, 1799, 43200)
    CODES = (
        "K1",
        "K1",
        "K1",
        "k1",
        "K1 ",
        "",
        " ",
        "É2",
        "é2",
        *(f"K{n}" for n in range(2, 30)),
    )
    CURRENCIES = ("USD", "USD", "USD", "USD", "EUR", "usd", "USD\n")
    FEES = ("SHIP", "SHIP", "SHIP", "SHIP", "PICK", "FBAO", "TOPUP", "")
    AMOUNTS = (
        "1",
        "1",
        "1",
        "2.5",
        "2.5",
        "3",
        "0",
        "-1",
        "0.07",
        "500",
        "2000",
        "9999999999.99",
    )
    TRACKING = (
        "TQ1122334",
        "TQ1122335",
        "TQ112233",
        "TQ11223",
        "TQ11222334",
        "TQ1212334",
        "QT1122334",
        "TQ1122343",
        "TQ112\N{GRINNING FACE}334",
        "TQ1122334 ",
        "",
    )
    TYPED_AMOUNTS = (
        "3.10",
        "3",
        "-0.5",
        " 7\N{NO-BREAK SPACE}",
        "3,10",
        "1.234",
        "４",
        "5\n",
        ".5",
    )
    TYPED_TIMES = (
        "2020-02-29",
        "2020/01/05 23:59:59",
        " 1900-01-01 ",
        "2019-02-29",
        "2020-01-05 24:00:00",
        "2020-1-5",
        "1899-12-31",
        "2020-01-05T10:00:00",
    )

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "ledger_flows": self._repeated(self._flows(1500)),
            "ledger_orders": self._repeated([self._header() for _ in range(400)]),
            "ledger_balances": self._repeated([self._balance() for _ in range(150)]),
            "wms_orders": [self._order(n) for n in range(120)],
            "billing_documents": [self._document(n) for n in range(400)],
            "billing_lines": self._lines(1200),
            "balance_log": self._repeated([self._log_entry(n) for n in range(200)]),
            "inbound_receipts": [self._receipt(n) for n in range(60)],
            "return_orders": [self._return(code) for code in dict.fromkeys(self.CODES)],
            "return_checks": self._repeated([self._check() for _ in range(150)]),
            "wms_products": self._repeated([self._product() for _ in range(60)]),
            "wms_labels": self._labels(),
            "ledger_flow_marks": self._repeated(
                [self._mark(n) for n in range(-120, 200)]
            ),
        }

    def _pick(self, *values):
        return None if self._random.random() < 0.06 else self._random.choice(values)

    def _some(self, factory) -> list | None:
        return self._pick(
            [self._pick(factory()) for _ in range(self._random.randrange(4))]
        )

    def _flows(self, count: int) -> list[dict]:
        """Generate flows with ID gaps; some duplicate another flow at the same or a nearby time."""
        flows = [self._flow(1 << 60)]
        for flow_id in self._random.sample(range(-100, count), count):
            original = self._random.choice(flows)
            if original["add_time"] and self._random.random() < 0.25:
                time = original["add_time"] + timedelta(
                    seconds=self._random.choice(self.OFFSETS)
                )
                flows.append(original | {"flow_id": flow_id, "add_time": time})
            else:
                flows.append(self._flow(flow_id))
        return flows

    def _lines(self, count: int) -> list[dict]:
        """Generate billing lines in which nearly every PICK fee has a matching PACK fee."""
        lines = [self._line(bi_id) for bi_id in range(count)]
        pick_lines = [
            row for row in lines if row["ft_code"] == "PICK" and self._pick(True)
        ]
        return lines + [
            row | {"bi_id": row["bi_id"] + count, "ft_code": "PACK"}
            for row in pick_lines
        ]

    def _repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 8)

    def _time(self) -> datetime | None:
        offset = timedelta(seconds=self._random.choice(self.OFFSETS))
        return self._pick(at(self._random.choice(self.DAYS)) + offset)

    def _dated(self) -> dict:
        time = self._time()
        shard_time = time if time and self._random.random() < 0.85 else self._time()
        return {
            "add_time": time,
            "shard": f"{shard_time:%Y%m}" if shard_time else "202010",
        }

    def _amount(self) -> Decimal | None:
        return money(self._pick(*self.AMOUNTS))

    def _flow(self, flow_id: int) -> dict:
        customer_id = self._random.choice((1, 1, 1, 1, 2, self._random.randrange(200)))
        return self._dated() | {
            "flow_id": flow_id,
            "serial_number": self._pick("S1", 'S"2,\r\n3', "S\\4\r"),
            "account_code": self._pick(f"A{customer_id}", f"A{customer_id + 1}"),
            "customer_code": self._pick(f"A{customer_id}"),
            "order_number": self._pick(*self.CODES, "L1", "L2", "X1"),
            "currency_code": self._pick(*self.CURRENCIES),
            "charge_type": self._pick(0, 0, 0, 1, 2, 7),
            "flow_type": self._pick(0, 1, 1, 1, 2, 5),
            "types_of_fee": self._pick(*self.FEES),
            "amount": self._amount(),
        }

    def _mark(self, flow_id: int) -> dict:
        return {
            "flow_id": flow_id,
            "mark": self._pick("estimate", "reversal", "reversal", "other"),
            "estimate_id": self._pick(*range(-120, 200)),
        }

    def _header(self) -> dict:
        return self._dated() | {
            "order_number": self._pick(*self.CODES[:-5], "L1", "k3  "),
            "business_type": self._pick("so", "as"),
            "charge_type": self._pick(0, 0, 1, 2),
            "currency_code": self._pick(*self.CURRENCIES),
            "order_add_time": self._time(),
        }

    def _balance(self) -> dict:
        return {
            "account_code": self._pick("A1", "A2", "A3", "B1", "B2"),
            "kind": self._random.choice(("current", "bill", "bill", "bill", "other")),
            "currency_code": self._pick(*self.CURRENCIES),
            "balance": self._amount(),
            "bill_id": self._pick(1, 2, 3),
            "examine_status": self._pick(0, 1, 1, 1, 2),
            "period_end": self._time(),
        }

    def _order(self, order_id: int) -> dict:
        return {
            "order_id": order_id,
            "order_code": self._pick(*self.CODES) if order_id else "X1",
            "customer_code": self._pick("A1", "A2"),
            "warehouse_id": self._pick(1, 2),
            "order_status": self._pick(0, 0, 8) if order_id else 0,
            "order_type": self._pick(1, 10),
            "add_time": self._time(),
            "operation": self._pick({"ship_time": self._time()}),
        }

    def _document(self, bb_id: int) -> dict:
        charge = {
            "wsc_code": self._pick("W1", "W2"),
            "wsc_type": self._pick(1, 2, 2, 3, 4),
            "reference_code": self._pick(f"V{self._random.randrange(80)}"),
        }
        code = self._pick(*self.CODES)
        return {
            "bb_id": bb_id,
            "ds_code": self._pick("so", "as", "as", "ot", "va"),
            "bb_status": self._pick("y", "y", "y", "y", "n", "Y"),
            "warehouse_id": self._pick(9 if code in self.CODES[-7:] else 1),
            "bb_charge_time": self._time(),
            "bb_refer_code": code,
            "bb_reference_no": self._pick("PO1"),
            "account_codes": self._some(lambda: "A1"),
            "storage_charge": self._pick(charge, None, None, None),
        }

    def _line(self, bi_id: int) -> dict:
        return {
            "bi_id": bi_id,
            "bb_id": self._pick(*(self._random.randrange(410) for _ in range(9)), 1),
            "customer_code": self._pick("A1", "A2"),
            "ft_code": self._pick(*self.FEES),
            "bi_amount": self._amount(),
            "create_currency_code": self._pick(*self.CURRENCIES),
            "currency_code": self._pick(*self.CURRENCIES),
            "bi_status": self._pick(1, 2, 10),
            "bi_create_type": self._pick(0, 1),
            "bi_creator_id": self._pick(1, 3, 4, 99),
            "bi_verifier_id": self._pick(1, 3, 4, 99),
            "bi_add_time": self._time(),
            "bi_verify_time": self._time(),
            "bi_note": self._pick('a "note"\n备注'),
        }

    def _log_entry(self, cbl_id: int) -> dict:
        return {
            "cbl_id": cbl_id,
            "cbl_refer_code": self._pick(*self.CODES),
            "currency_code": self._pick(*self.CURRENCIES),
            "cbl_type": self._pick(0, 2, 2, 3),
            "cbl_value": self._amount(),
            "ft_code": self._pick(*self.FEES),
            "cbl_add_time": self._time(),
        }

    def _receipt(self, receipt_id: int) -> dict:
        def make_reservation() -> dict:
            reservation_id = self._random.randrange(receipt_id, receipt_id + 4)
            return {
                "reservation_number": self._pick(f"V{reservation_id}"),
                "is_fight": self._pick(1),
            }

        return {
            "receiving_code": f"V{receipt_id}",
            "customer_code": self._pick("A1", "A2"),
            "warehouse_code": self._pick("WH1", "WH2"),
            "first_sign_time": self._time(),
            "reservations": self._some(make_reservation),
        }

    def _return(self, code: str) -> dict:
        return {
            "asro_code": code,
            "order_code": self._pick("K1", None),
            "customer_code": self._pick("A1"),
            "tracking_no": self._pick("TQ1122334", "TQ11223", "", None),
            "sm_code": self._pick("FEDEXG-RETURN", "POST-RETURN"),
            "asro_status": self._pick(0, 14, 15),
            "asro_add_time": at("2020-01-31") if code == "K1" else self._time(),
        }

    def _check(self) -> dict:
        return {
            "list_name": self._random.choice(("orders", "charges", "statuses")),
            "return_number": self._pick(*self.CODES),
            "order_number": self._pick("K1", "", None),
            "tracking_number": self._pick(*self.TRACKING, None, None),
            "order_add_time": self._pick(*self.TYPED_TIMES),
            "customer_amount": self._pick(*self.TYPED_AMOUNTS),
            "total_amount": self._pick("9" * 16 + ".99", "9" * 17, "1"),
            "charged_amount": self._pick("1", "2", "N/A"),
            "wms_status": self._pick("done"),
        }

    def _product(self) -> dict:
        def make_inventory_entry() -> dict:
            quantity_fields = (
                "pi_sellable",
                "pi_reserved",
                "pi_unsellable",
                "pi_stocking",
            )
            quantities = {
                field: self._pick(0, -3, 2_000_000_000) for field in quantity_fields
            }
            return quantities | {"customer_code": self._pick("A1", "A2")}

        measurements = ("weight", "height", "width", "length")
        return {
            "product_barcode": self._pick("B1", "B2", "B5", "B10", ""),
            "customer_code": self._pick("A1", "A2"),
            "contain_battery": self._pick(0, 2, 2),
            "inventory": self._some(make_inventory_entry),
            **{
                f"product_real_{name}": money(self._pick(0, 1, 2, 30, 45))
                for name in measurements
            },
        }

    def _labels(self) -> list[dict]:
        entries = [
            ("warehouse", "WH1", "North"),
            ("warehouse", "WH2", "South"),
            ("user", "u3", "Kim"),
            ("user", "u4", "Kim"),
            ("fee_type", "SHIP", "Shipping"),
            ("return_status", "0", "announced"),
            ("return_status", "14", "announced"),
        ]
        return [
            {"entry_id": entry_id, "kind": kind, "code": code, "label": label}
            for entry_id, (kind, code, label) in enumerate(entries, start=1)
        ]
