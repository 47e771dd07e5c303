"""Entity resolution for customer records that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    trim,
)

from tallyhouse.functions.text import empty_to_null, phone_digits
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import with_repeats


def duplicate_customer_groups(raw_customers: DataFrame) -> DataFrame:
    """Group customers linked directly or transitively by a shared email or phone number.

    Emails are compared case-insensitively, and phone numbers by their significant digits. Returns
    one row per customer with ``group_id`` (the lowest id in its group) and ``group_size``.
    """
    contact_keys = array(
        concat(lit("email:"), empty_to_null(lower(trim("email")))),
        concat(lit("phone:"), phone_digits(col("phone"))),
    )
    contacts = raw_customers.select(
        "id", explode(contact_keys).alias("contact")
    ).dropna()
    # Link to each contact's lowest id to keep the edge count linear, even for placeholder values.
    components = connected_components(
        with_repeats(contacts, "contact"), "id", "kept_id"
    )
    customer_groups = (
        raw_customers.select("id")
        .distinct()
        .join(components, "id", "left")
        .select("id", coalesce("component", "id").alias("group_id"))
    )
    return with_repeats(customer_groups, "group_id", "left").select(
        "id", "group_id", coalesce("occurrences", lit(1)).alias("group_size")
    )
