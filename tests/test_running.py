"""Check that sliced window functions match native Spark windows for any slice boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.draws import RandomGenerator
from tallyhouse.operators import running
from tests.support import to_multiset, column


@pytest.fixture
def events(spark):
    """Return events skewed towards one key and one time, with nulls in key, time and value."""
    rng = RandomGenerator(7, "events")
    return spark.range(600).withColumns(
        {
            "key": rng.weighted(
                "key", {"hot": 60, None: 20, "a": 10, "z": 9, "rare": 1}
            ),
            "time": rng.weighted("time", {5: 70, None: 10, 1: 10, 9: 10}),
            "value": when(rng.fraction("known") < 0.04, rng.integer("value", -9, 9)),
        }
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slices", [1, 23])
def test_sliced_window_functions_match_native_windows(configure, events, keys, slices):
    configure({"spark.sql.shuffle.partitions": str(slices)})
    order = [desc_nulls_first("time"), "id"]
    value = col("value")
    sequences = running.Sequences.of(events, keys, order).measure(
        n=running.count(),
        positives=running.count(value > 0),
        total=running.total(value),
        top=running.preceding_max(value),
        known=running.last_non_null(value),
        before=running.lag("value"),
        after=running.lead("value"),
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        count_if(value > 0).over(window),
        coalesce(F.sum(value).over(window), lit(0)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last(value, ignorenulls=True).over(window),
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
    )
    assert sorted(sequences.rows().collect()) == sorted(expected_df.collect())


def test_running_count_continues_across_slices_emptied_by_filter(configure, events):
    configure({"spark.sql.shuffle.partitions": "23"})
    has_value = col("value").isNotNull()
    filtered = (
        running.Sequences.of(events, ["key"], ["id"])
        .where(has_value)
        .measure(n=running.count())
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert to_multiset(filtered.rows()) == to_multiset(
        events.where(has_value).withColumn("n", row_number)
    )


def test_skewed_key_with_tied_times_is_split_evenly_across_slices(configure, events):
    configure({"spark.sql.shuffle.partitions": "10"})
    local_row_number = running.SlicedWindowFunction(
        local=F.row_number().over,
        summary=count("*"),
        carry=lambda c, _: c,
        merge=lambda n, _: n,
    )
    sequences = running.Sequences.of(events, ["key"], ["time", "id"]).measure(
        size=local_row_number
    )
    assert max(column(sequences.rows(), "size")) <= 1.5 * 600 / 10


def test_rows_are_numbered_without_gaps(configure, events):
    configure({"spark.sql.shuffle.partitions": "23"})
    numbered_df = running.add_row_numbers(events, [desc("id")], "n")
    assert column(numbered_df, "n") == list(range(600, 0, -1))


@pytest.mark.parametrize(
    ("stored", "first"), [(range(0), 1), (range(2**40, 2**40 + 3), 2**40 + 3)]
)
def test_assigns_sequential_ids_after_max_stored_id(spark, stored, first):
    new_df = spark.range(5).select(col("id").alias("arrival"))
    numbered_df = running.assign_ids(
        new_df, ["arrival"], spark.range(stored.start, stored.stop)
    )
    assert column(numbered_df, "id", order="arrival") == list(range(first, first + 5))
