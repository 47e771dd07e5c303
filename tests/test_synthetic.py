from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import count

from tallyhouse.loading.cleaning import clean_bank
from tallyhouse.loading.quarantine import filter_valid_rows
from tallyhouse.plans import samples
from tallyhouse.plans.inputs import Inputs
from tallyhouse.quality import constraints
from tallyhouse.quality.history import evaluate_bank
from tallyhouse.quality.suites import standard_suites
from tallyhouse.schema import Bank
from tallyhouse.sources.csv_extracts import read_extracts
from tallyhouse.sources.scratch import materialize
from tallyhouse.synthetic.defects import inject_defects
from tallyhouse.synthetic.generate import generate_bank
from tests.support import to_multiset, to_tuples

TODAY = date(2026, 5, 11)
SIZES = {"customers": 300, "accounts": 500, "transactions": 4000, "loans": 200}


@pytest.fixture(scope="module")
def invented(spark):
    raw_bank = generate_bank(spark, TODAY, SIZES)
    return Bank.of(lambda table: materialize(raw_bank[table], table))


def test_synthetic_bank_satisfies_all_constraints(invented):
    valid_bank = filter_valid_rows(clean_bank(invented), TODAY)
    assert {table: df.count() for table, df in valid_bank.items()} == SIZES


def test_generation_is_deterministic_per_seed(spark, invented):
    assert to_multiset(generate_bank(spark, TODAY, SIZES).loans) == to_multiset(
        invented.loans
    )
    assert to_multiset(generate_bank(spark, TODAY, SIZES, seed=1).loans) != to_multiset(
        invented.loans
    )


def test_values_match_expected_distributions_and_ranges(invented):
    status_percentages = dict(
        invented.transactions.groupBy("status").agg(count("*") / 40).collect()
    )
    assert status_percentages == pytest.approx(
        {"completed": 85, "pending": 8, "failed": 5, "reversed": 2}, abs=2
    )
    home_loans = invented.loans.where("loan_type = 'home'").collect()
    assert all(100_000 <= loan.principal_amount <= 500_000 for loan in home_loans)
    assert all(
        0 <= loan.outstanding_amount <= loan.principal_amount for loan in home_loans
    )


def test_generating_child_rows_requires_parent_rows(spark):
    with pytest.raises(ValueError, match="no accounts without customers"):
        generate_bank(spark, TODAY, {"customers": 0})


def test_extract_sizes_default_to_landing_row_counts(spark, small_dir):
    row_counts = {
        table: df.count() for table, df in Inputs(spark, small_dir).raw_bank.items()
    }
    summary_df = samples.generate_test_extracts(spark, small_dir)
    assert set(to_tuples(summary_df)) == {
        (table, n, n, n, 0) for table, n in row_counts.items()
    }


def test_quality_checks_detect_injected_defects(invented):
    dirty_bank = inject_defects(invented, TODAY).raw
    cleaned_bank = clean_bank(dirty_bank)
    expected_counts = {**SIZES, "customers": 300 - 49, "transactions": 4000 - 200 - 79}
    suites = standard_suites(
        TODAY, {table: (n, n) for table, n in expected_counts.items()}
    )
    failures = (
        evaluate_bank(cleaned_bank, suites.values()).where("NOT success").collect()
    )
    overdrawn_df = invented.accounts.where(
        "balance < 0 OR (id <= 40 AND account_type = 'savings')"
    )
    assert {row.column_name: row.unexpected_count for row in failures} == {
        "email": 1,
        "status": 30,
        "date_of_birth": 20,
        "balance": overdrawn_df.count(),
        "account_type": 25,
        "transaction_date": 150,
        "interest_rate": 35,
        "end_date": 25,
        "outstanding_amount": 45,
    }
    orphans_df = constraints.orphan_rows(cleaned_bank, dirty_bank).where(
        "cause = 'unknown'"
    )
    assert sorted(row.id for row in orphans_df.collect()) == list(range(351, 451))


def parse_day_first_date(text):
    return datetime.strptime(text.strip(" "), "%d/%m/%Y").date()


def test_inject_defects_changes_only_reported_values_within_expected_ranges(
    spark, awkward_dir, tmp_path
):
    defects_df = samples.inject_defects(spark, awkward_dir, target=str(tmp_path))
    defect_columns = {
        (table, row_id): name for table, row_id, name, _ in to_tuples(defects_df)
    }
    raw_bank = Inputs(spark, awkward_dir).raw_bank
    assert to_multiset(inject_defects(raw_bank, TODAY).defects) == to_multiset(
        defects_df
    )

    day_offsets = [timedelta(days) for days in range(1, 366)]
    account_ids = {row.id for row in raw_bank.accounts.collect()}
    first_reference = raw_bank.transactions.orderBy("id").first().reference_id
    defect_checks = {
        "email": lambda row: row.email is None,
        "status_code": lambda row: row.status_code in (4, 5, 99),
        "date_of_birth": lambda row: parse_day_first_date(row.date_of_birth) - TODAY
        in day_offsets,
        "balance": lambda row: row.account_type == "savings"
        and -5000 <= row.balance <= -100,
        "account_type": lambda row: row.account_type
        in ("checking", "investment", "loan"),
        "amount": lambda row: -1000 <= row.amount <= -10,
        "transaction_date": lambda row: row.transaction_date.date() - TODAY
        in day_offsets,
        "account_id": lambda row: row.account_id not in {None, *account_ids},
        "reference_id": lambda row: row.reference_id == (first_reference or None),
        "interest_rate": lambda row: 95 <= row.interest_rate <= 99,
        "end_date": lambda row: (
            row.end_date is None
            or parse_day_first_date(row.start_date) - parse_day_first_date(row.end_date)
            in day_offsets
        ),
        "outstanding_amount": lambda row: row.outstanding_amount is None,
    }
    for table, df in read_extracts(spark, str(tmp_path)).items():
        originals = {
            row.id: row.asDict() for row in raw_bank[table].replace("", None).collect()
        }
        assert to_multiset(df.select("id")) == to_multiset(raw_bank[table].select("id"))
        for row in df.collect():
            defect_column = defect_columns.get((table, row.id))
            assert {
                name
                for name, old_value in originals[row.id].items()
                if row[name] != old_value
            } <= {defect_column}
            assert defect_column is None or defect_checks[defect_column](row)

    transaction_defects = [
        defect_columns[key]
        for key in sorted(defect_columns)
        if key[0] == "transactions"
    ]
    expected_counts = Counter(
        amount=200, transaction_date=150, account_id=100, reference_id=80
    )
    assert transaction_defects == list(expected_counts.elements())
