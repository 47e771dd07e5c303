"""Column expression tests. The last value of each case is the hand-computed expected result."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import count

from tallyhouse.functions import labels, loans, money, text, times
from tallyhouse.functions.draws import RandomGenerator
from tests.support import evaluate

CASES = {
    "strict_date": (
        times.strict_date,
        "string",
        [
            ("29/02/2020", date(2020, 2, 29)),
            ("10/10/1582", date(1582, 10, 10)),
            ("31/12/9999", date(9999, 12, 31)),
            ("31/02/2020", None),
            ("1/2/2020", None),
            ("01/01/0000", None),
            ("01/01/+10000", None),
            (None, None),
        ],
    ),
    "strict_timestamp": (
        times.strict_timestamp,
        "string",
        [
            ("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30)),
            ("2026-03-08", None),
            ("2026-03-08 24:00:00", None),
            ("2026-03-08 02:30:00\n", None),
        ],
    ),
    "hour_start_in_a_clock_change": (
        times.hour_start,
        "timestamp_ntz",
        [("2026-03-08 02:59:59.9", datetime(2026, 3, 8, 2))],
    ),
    "whole_seconds": (
        times.whole_seconds,
        "timestamp_ntz timestamp_ntz",
        [
            ("2026-03-08 01:59:00", "2026-03-08 03:00:00.9", 3660),
            ("2026-01-01 00:00:01.9", "2026-01-01 00:00:00", -1),
        ],
    ),
    "strict_email": (
        text.is_strict_email,
        "string",
        [
            ("a@b.co", True),
            ("a@b.co\n", True),
            ("a@b.c", False),
            ("", False),
            (None, None),
        ],
    ),
    "loose_email": (
        text.is_loose_email,
        "string",
        [
            ("a@b.c", True),
            ("a b@c.de", False),
            ("a\xa0b@c.de", False),
            ("a@.c", False),
            (None, None),
        ],
    ),
    "phone_digits": (
        text.phone_digits,
        "string",
        [("+00 (123) 456-70", "12345670"), ("0123456", None), ("0000000", None)],
    ),
    "search_pattern": (
        text.search_pattern,
        "string",
        [
            ("A_b", "%a_b%"),
            (r"\%\x", r"%\%x%"),
            ("a\\\\b", "%a\\\\b%"),
            ("end\\", r"%end\%"),
        ],
    ),
    "monthly_instalment": (
        loans.monthly_instalment,
        "decimal(15,2) decimal(5,2) int",
        [
            (250_000, 8.5, 7305, Decimal("2159.37")),
            (10_000, 12, 360, Decimal("888.49")),
            (1200, 12, 59, Decimal("1212.00")),
            (1200, 12, 29, 0),
            (1200, 12, -40, 0),
            (1200, 12, None, 0),
            (1200, 0, 360, None),
            (None, 12, 360, None),
            (1200, 99, 2_900_000, None),
            (9_999_999_999_999, 30, 30, None),
        ],
    ),
    "repayment_percentage": (
        loans.repayment_percentage,
        "decimal(15,2) decimal(15,2)",
        [
            (300, 200, Decimal("33.33")),
            (300, 450, -50),
            (200, 199.99, Decimal("0.01")),
            (200, 200.01, Decimal("-0.01")),
            (0.01, 9_999_999_999_999, -99_999_999_999_989_900),
            (300, None, None),
            (0, 5, None),
        ],
    ),
    "signed_amount": (
        money.signed_amount,
        "string decimal(15,2)",
        [("credit", 5, 5), ("transfer", 5, -5), ("CREDIT", 5, -5), (None, 5, -5)],
    ),
    "strict_decimal": (
        money.strict_decimal,
        "string",
        [
            ("-1.005", Decimal("-1.01")),
            ("1e3", None),
            ("9999999999999.995", None),
            ("007", 7),
        ],
    ),
    "account_type_label": (
        labels.account_type_label,
        "string",
        [
            ("fixed_deposit", "Fixed Deposit"),
            ("a_bC_d  e", "A BC_d  E"),
            ("", ""),
            (None, None),
        ],
    ),
    "amount_label": (
        labels.amount_label,
        "string decimal(15,2)",
        [
            ("USD ", 1234.5, "USD 1,234.5"),
            ("$", -20, "$-20"),
            ("$", 0.05, "$0.05"),
            ("$", None, None),
        ],
    ),
    "rate_label": (labels.rate_label, "decimal(5,2)", [(8.5, "8.50%"), (0, "0.00%")]),
    "kyc_label": (labels.kyc_label, "boolean", [(True, "Verified"), (None, "Pending")]),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, input_types, cases = CASES[name]
    actual = evaluate(spark, expression, input_types, [case[:-1] for case in cases])
    assert actual == [case[-1] for case in cases]


def test_random_values_depend_on_seed_not_partitioning(spark):
    def generate_values(seed, num_partitions):
        ids_df = spark.range(200, numPartitions=num_partitions)
        return [
            row[0]
            for row in ids_df.select(
                RandomGenerator(seed, "t").integer("n", 3, 7)
            ).collect()
        ]

    assert generate_values(1, 1) == generate_values(1, 7) != generate_values(2, 1)
    assert set(generate_values(1, 1)) == {3, 4, 5, 6, 7}


def test_weighted_sampling_matches_expected_distribution(spark):
    sample_col = RandomGenerator(1, "t").weighted("kind", {"a": 70, None: 10, "b": 20})
    counts = dict(spark.range(20_000).groupBy(sample_col).agg(count("*")).collect())
    assert counts == pytest.approx({"a": 14_000, None: 2_000, "b": 4_000}, rel=0.06)
