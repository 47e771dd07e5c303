"""Account status history, point-in-time status lookups and late-arriving message detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, make_dt_interval, trim, when

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.times import whole_seconds
from tallyhouse.operators import running
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.schema import ARRIVAL_ORDER


def _build_status_events(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the statuses from the account extract and the change log.

    Extract rows have a null timestamp, so they sort before change log rows.
    """
    status = when(col("is_deleted"), "deleted").otherwise(trim("status"))
    deduped_changes = first_per_key(
        changes, ["account_id", "changed_at"], [desc("change_id")]
    )
    return union_all(
        [
            deduped_changes.select(
                "account_id",
                status.alias("status"),
                col("changed_at").alias("at"),
                "change_id",
            ),
            accounts.select(col("id").alias("account_id"), "status"),
        ]
    )


def account_status_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build contiguous status periods per account (SCD Type 2). Null bounds are open-ended."""
    previous = col("before")
    return (
        running.Sequences.of(
            _build_status_events(accounts, changes), ["account_id"], ["at"]
        )
        .measure(before=running.lag("status"))
        .where(previous.isNull() | ~previous["status"].eqNullSafe(col("status")))
        .measure(number=running.count(), after=running.lead("at"))
        .rows()
        .select(
            "account_id",
            col("number").cast("int").alias("period_number"),
            "status",
            col("at").alias("valid_from"),
            col("after.at").alias("valid_to"),
        )
    )


def account_status_at_posting(
    accounts: DataFrame, changes: DataFrame, feed: DataFrame
) -> DataFrame:
    """Look up the account status in effect when each message was received.

    This is an as-of join: messages and status events are sorted together, and the latest status
    is forward-filled.
    """
    messages = feed.select(
        "message_id", "account_id", col("received_at").alias("at")
    ).distinct()
    is_status_event = col("message_id").isNull()
    state = when(
        is_status_event, make_struct(change_id=col("change_id"), status=col("status"))
    )
    events = union_all([messages, _build_status_events(accounts, changes)])
    status = when(col("state").isNull(), "unknown").otherwise(col("state.status"))
    return (
        running.Sequences.of(events, ["account_id"], ["at", "message_id"])
        .measure(state=running.last_non_null(state))
        .rows()
        .where(~is_status_event)
        .select(
            "message_id",
            "account_id",
            col("at").alias("received_at"),
            "state.change_id",
            status.alias("account_status"),
        )
    )


def late_messages(feed: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Find messages more than ``tolerance_seconds`` behind the maximum event time seen so far.

    These are the messages that a watermark with the same delay would drop.
    """
    event_time = col("transaction_date")
    max_event_time = col("newest_seen")
    valid_feed = feed.where(event_time <= col("received_at"))
    messages = valid_feed.select(
        "message_id", "received_at", "transaction_date"
    ).distinct()
    return (
        running.Sequences.of(messages, [], ARRIVAL_ORDER)
        .measure(newest_seen=running.preceding_max(event_time))
        .rows()
        .where(
            max_event_time - event_time > make_dt_interval(secs=lit(tolerance_seconds))
        )
        .withColumn("seconds_behind", whole_seconds(event_time, max_event_time))
    )
