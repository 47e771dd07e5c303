import csv
import re
from datetime import date

import pytest

from tallyhouse.plans import quality
from tallyhouse.plans.sql import statement
from tallyhouse.quality import constraints
from tallyhouse.quality.history import QualityHistory
from tallyhouse.quality.rules import Between, NotNull, RowCount, Suite, Unique
from tallyhouse.quality.suites import parse_suites, standard_suites
from tallyhouse.schema import Bank
from tests.support import assert_same_table, create_df, run_sql, to_tuples

TODAY = date(2026, 5, 11)


def get_unexpected_counts(suite, df):
    return {
        (r.rule, r.column_name): r.unexpected_count
        for r in suite.evaluate(df).collect()
    }


def create_bank(spark, **tables):
    return Bank.of(lambda table: create_df(spark, table, tables.get(table, [])))


def test_unique_rule_flags_all_duplicates_and_ignores_nulls(spark):
    contacts = [("a", "1"), ("a", "2"), ("b", "2"), (None, "2"), (None, None)]
    rows = [
        {"id": n, "email": email, "phone": phone}
        for n, (email, phone) in enumerate(contacts)
    ]
    customers_df = create_df(spark, "customers", rows)
    suite = Suite(
        "customers", [Unique("email"), Unique("phone"), Unique("id"), RowCount(5, 5)]
    )
    assert get_unexpected_counts(suite, customers_df) == {
        ("unique", "email"): 2,
        ("unique", "phone"): 3,
        ("unique", "id"): 0,
        ("row_count", "*"): 0,
    }
    failed = sorted(
        to_tuples(suite.failed_rows(customers_df).select("column_name", "id"))
    )
    assert failed == [
        ("email", 0),
        ("email", 1),
        ("phone", 1),
        ("phone", 2),
        ("phone", 3),
    ]


def test_overdrawn_current_account_passes_constraint_but_fails_quality_rule(spark):
    bank = create_bank(
        spark, accounts=[{"id": 1, "account_type": "current", "balance": -1}]
    )
    assert constraints.check_violations(bank, TODAY).isEmpty()
    assert (
        get_unexpected_counts(standard_suites(TODAY)["accounts"], bank.accounts)[
            "between", "balance"
        ]
        == 1
    )


def test_cutoff_date_and_row_count_bounds_are_configurable(spark):
    df = create_df(spark, "customers", [{"id": 1, "date_of_birth": "2026-05-12"}])
    default = get_unexpected_counts(standard_suites(TODAY)["customers"], df)
    lenient = get_unexpected_counts(
        standard_suites(date(2026, 5, 12), {"customers": (1, 1)})["customers"], df
    )
    assert {rule for rule in default if default[rule] != lenient[rule]} == {
        ("row_count", "*"),
        ("between", "date_of_birth"),
    }


def test_suites_can_be_declared_in_json(spark):
    suites_json = """{"transactions": [
        {"rule": "between", "column": "amount", "low": 0.1},
        {"rule": "between", "column": "transaction_date", "high": "2026-03-08 02:30:00"},
        {"rule": "in_set", "column": "currency", "values": ["EUR"], "category": "policy"}]}"""
    rows = [
        {
            "id": 1,
            "amount": "0.10",
            "transaction_date": "2026-03-08 02:30:00",
            "currency": "EUR",
        },
        {
            "id": 2,
            "amount": "0.09",
            "transaction_date": "2026-03-08 03:00:00",
            "currency": "eur",
        },
    ]
    suite = parse_suites(suites_json)["transactions"]
    assert list(
        get_unexpected_counts(suite, create_df(spark, "transactions", rows)).values()
    ) == [1, 1, 1]
    with pytest.raises(ValueError, match="unknown rule 'shiny'"):
        parse_suites('{"loans": [{"rule": "shiny"}]}')
    with pytest.raises(ValueError, match="'cards' is not one of the bank's tables"):
        parse_suites('{"cards": [{"rule": "not_null", "column": "id"}]}')


def test_history_appends_runs_and_keeps_latest_report_per_label(spark, tmp_path):
    history = QualityHistory(spark, str(tmp_path))
    suites = [Suite("loans", [NotNull("status"), Between("interest_rate", 1, 30)])]
    history.run(create_bank(spark, loans=[{"id": 1}]), suites, "nightly")
    first_run_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("runs/*/*")
    }
    summary_df = history.run(
        create_bank(spark, loans=[{"id": 1, "status": "active"}]), suites, "nightly"
    )

    assert sorted(to_tuples(summary_df)) == [
        ("all", 2, 2, 0, True),
        ("loans_suite", 2, 2, 0, True),
    ]
    assert first_run_mtimes == {
        file: file.stat().st_mtime_ns for file in first_run_mtimes
    }
    assert sorted(row.success for row in history.results().collect()) == [
        False,
        True,
        True,
        True,
    ]
    (report,) = tmp_path.glob("reports/nightly/*.csv")
    assert [
        row["success"] for row in csv.DictReader(report.read_text().splitlines())
    ] == ["true"] * 2


def test_rejects_path_traversal_in_run_label(spark, tmp_path):
    with pytest.raises(ValueError, match="plain folder name"):
        QualityHistory(spark, str(tmp_path)).run(create_bank(spark), [], "../runs")


def test_run_report_covers_loaded_and_valid_rows(spark, awkward_dir):
    report_df = quality.dq_run_report(spark, awkward_dir)
    assert_same_table(
        report_df.drop("run_name"),
        run_sql(awkward_dir, statement("quality_by_category")),
    )
    runs = set(to_tuples(report_df.select("run_label", "run_name")))
    assert len(runs) == len({name for _, name in runs}) == 2
    assert all(re.match(r"\d{8}-\d{6}", name) for _, name in runs)
