from datetime import date

import pytest

from ledgercheck import cli
from ledgercheck.functions.periods import Period
from ledgercheck.jobs import JOBS
from tests.compare import sorted_column_values
from tests.samples import make_flow


def parse_command(command):
    return cli.build_parser().parse_args(
        [*command.split(), "--source", "in", "--output", "out"]
    )


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_job_parameters_are_exposed_as_cli_options():
    args = parse_command(
        "return_fee_totals --period 2021-02-01..=2021-03-01 --shards 202102 202103"
    )
    assert args.period == Period(date(2021, 2, 1), date(2021, 3, 1), closed=True)
    assert (args.shards, args.by_currency) == (["202102", "202103"], False)


def test_run_date_is_required():
    with pytest.raises(SystemExit):
        parse_command("duplicate_charges")


def test_monitor_uses_run_date_and_normalized_codes(source, output, published):
    flows = [
        make_flow(1, time="2021-01-01"),
        make_flow(2, time="2021-01-01", order_number="k1 "),
    ]
    command = "duplicate_charges --run-date 2021-01-02 --normalize-codes".split()
    cli.main([*command, "--source", source(ledger_flows=flows), "--output", output])
    assert sorted_column_values(published("duplicate_charges"), "dtdate") == [
        date(2021, 1, 2)
    ]


def test_show_lists_and_displays_published_report(source, output, capsys):
    source_dir = source(ledger_flows=[make_flow(1), make_flow(4244)])
    cli.main(
        ["ledger_id_gaps", "--source", source_dir, "--output", output, "--rows", "0"]
    )
    capsys.readouterr()
    cli.main(["show", "--output", output])
    assert capsys.readouterr().out == "ledger_id_gaps\n"
    cli.main(["show", "ledger_id_gaps", "--output", output])
    assert "4242" in capsys.readouterr().out


def test_expired_lists_replaced_directories_after_retention_period(
    spark, store, output, capsys
):
    store.replace("t", spark.range(1))
    (replaced_dir,) = store.locations("t")[""]
    store.replace("t", spark.range(2))
    for retention_days, expected in (("1", []), ("0", [replaced_dir])):
        cli.main(["expired", "--output", output, "--days", retention_days])
        assert capsys.readouterr().out.split() == expected
