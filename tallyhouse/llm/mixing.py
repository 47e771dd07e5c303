"""Mix sources into a single training order, with weights that vary over training.

A source's schedule gives its weight at evenly spaced positions from the start of training (0) to
the end (1), with linear interpolation between them. The schedule's integral sets the source's share
of the word budget, and the integral up to a position is the cumulative demand for its words. The
source's documents are ordered randomly, and each is assigned the position at which demand reaches
its midpoint. Sorting by position interleaves the sources as scheduled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.basics import sum_or_zero
from tallyhouse.llm.columns import (
    unnest_columns,
    nest_columns,
    let,
    nest_except_text,
    unnest_with_text,
    uniform,
    split_words,
)
from tallyhouse.llm.lanes import assign_lanes, compute_lane_totals, with_offsets
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.operators.running import add_row_numbers
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_LANES_PER_TASK = 4


def _integrate_schedules(source_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's schedule ``knots``, their cumulative ``areas`` and the total ``weight``."""
    deduped_schedules = schedules.groupBy(col("source").alias("scheduled")).agg(
        F.max("weights").alias("weights")
    )
    clamped_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_knots = array_repeat(coalesce(get(clamped_weights, 0), lit(0.0)), 2)
    knots = col("knots")
    num_segments = size("knots") - 1

    def add_trapezoid(areas: Column, knot_idx: Column) -> Column:
        area = (knots[knot_idx - 1] + knots[knot_idx]) / (2 * num_segments)
        return concat(areas, array(element_at(areas, -1) + area))

    initial_areas = array(lit(0)).cast("array<double>")
    return (
        source_sizes.join(
            deduped_schedules, skew_join_condition("name", "scheduled"), "left"
        )
        .withColumn(
            "knots",
            when(size(clamped_weights) > 1, clamped_weights).otherwise(constant_knots),
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(1), num_segments), initial_areas, add_trapezoid),
        )
        .withColumn("weight", element_at("areas", -1))
        .drop("scheduled", "weights")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_rate


def _position_for_demand(demand: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches ``demand`` words."""
    knots = col("knots")
    areas = col("areas")
    num_segments = size("knots") - 1
    area = demand / col("target") * col("weight")

    def solve_in_segment(segment: Column) -> Column:
        # The integral of a linear segment is quadratic. This root also holds for zero slope.
        remaining_area = (area - areas[segment]) * num_segments
        start = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        weight_at_root = sqrt(
            greatest(start * start + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            segment
            + coalesce(try_divide(2 * remaining_area, start + weight_at_root), lit(0))
        ) / num_segments

    return let(
        size(F.filter(F.slice(areas, 2, num_segments - 1), lambda end: end <= area)),
        solve_in_segment,
    )


def _epoch_positions() -> Column:
    """Return one position for each epoch of the source that reaches this document's midpoint."""
    midpoint = col("offset") + col("size") / 2
    num_epochs = ceil((col("target") - midpoint) / col("source_size"))
    positions = transform(
        sequence(lit(0), num_epochs - 1),
        lambda epoch: _position_for_demand(epoch * col("source_size") + midpoint),
    )
    is_sampled = (col("size") > 0) & (midpoint < col("target"))
    return when(is_sampled, positions).otherwise(array())


def _non_text_sort_key() -> Column:
    return col("row").dropFields("text").cast("string")


def _salt_duplicate_draws(duplicates: DataFrame, seed: int) -> DataFrame:
    """Assign a new ``draw`` to each row that shares one, to spread duplicates evenly over lanes.

    ``serial`` only breaks ties between identical rows, so the result does not depend on it.
    """
    duplicates = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id()), "copies"
    )
    numbered = add_row_numbers(
        duplicates, ["draw", _non_text_sort_key(), "serial"], "number"
    )
    return numbered.withColumn("draw", uniform(seed, "copy", "number"))


def _assign_document_lanes(docs: DataFrame, seed: int) -> list[DataFrame]:
    """Return each document's ``source``, ``size``, ``draw`` and ``lane`` in two DataFrames.

    The first also includes the original ``row``.
    """
    nested_docs = nest_columns(
        docs,
        source=col("source"),
        size=size(split_words("text")).cast("long"),
        draw=uniform(seed, "queue", "doc_id", "text"),
    )
    metadata = materialize(nested_docs.drop("row"), "tickets")
    duplicate_draws = metadata.groupBy("draw").count().where(col("count") > 1)
    duplicate_draws = materialize(duplicate_draws.select("draw"), "shared-draws")
    dfs = [nested_docs, metadata]
    if not duplicate_draws.isEmpty():
        salted = _salt_duplicate_draws(
            nested_docs.join(duplicate_draws, "draw", "left_semi"), seed
        )
        unique_dfs = (df.join(duplicate_draws, "draw", "left_anti") for df in dfs)
        dfs = [df.union(salted.select(*df.columns)) for df in unique_dfs]
    num_lanes = _LANES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    return [assign_lanes(df, "source", num_lanes) for df in dfs]


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and at which positions each document appears in training.

    Adds ``size`` in words, the ``source_size`` and ``target`` of the document's ``source``, and
    ``positions``, with one entry for each time it is sampled. Documents are sampled whole, so each
    source ends up within half a document of its target. The result does not depend on partitioning.

    Null is treated as a regular source. Sources without a schedule are never sampled, nor are texts
    that are null or have no words. Every row counts as a document, even if its id is null.
    Duplicate rows are placed independently in the random order.

    Args:
        schedules: ``source`` and an array of ``weights``. A single weight is a constant schedule.
            Null and negative weights count as 0. If a source has several schedules, the maximum
            is used.
        budget: the number of words to sample, as a multiple of the total word count of ``docs``.
        max_repeats: the maximum number of times a document may be sampled.
    """
    nested_docs, metadata = _assign_document_lanes(docs, seed)
    lane_totals = compute_lane_totals(metadata, col("size"))
    source_sizes = lane_totals.groupBy(col("lane.key").alias("name")).agg(
        F.sum("lane_total").alias("source_size")
    )
    sources = materialize(_integrate_schedules(source_sizes, schedules), "sources")
    plan = (
        with_offsets(nested_docs, lane_totals, col("size"), _non_text_sort_key())
        .join(
            _allocate_budget(sources, budget, max_repeats),
            skew_join_condition("source", "name"),
        )
        .withColumn("positions", _epoch_positions())
    )
    return unnest_columns(plan, "size", "source_size", "target", "positions")


def build_training_order(plan: DataFrame, with_unused: bool = False) -> DataFrame:
    """Explode the output of ``plan_mix`` to one row per occurrence, range-sorted by ``position``.

    ``epoch`` counts the document's earlier occurrences. With ``with_unused``, documents that are
    never sampled are included at the end, with nulls in both columns.
    """
    explode = posexplode_outer if with_unused else posexplode
    occurrences = nest_columns(plan).select(
        "row", explode("row.positions").alias("epoch", "position")
    )
    return unnest_columns(occurrences, "epoch", "position").orderBy(
        asc_nulls_last("position"), "doc_id", "source"
    )


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows ``plan_mix`` samples, unchanged, once per occurrence, in training order."""
    plan = plan_mix(
        nest_except_text(docs, "doc_id", "source"), schedules, budget, max_repeats, seed
    )
    return unnest_with_text(build_training_order(plan))
