"""Detect record boundaries in CSV files of any size, including multiline quoted fields.

Files are read as lines, so they remain splittable. Each line determines, on its own, a transition
of the "inside a quoted field" state: keep, set, clear or flip. Transitions compose, so the state is
first computed within each input split and then propagated across splits.

An unterminated quoted field does not merge any lines. Its first line becomes a malformed record and
later lines are treated separately, so one unbalanced quote cannot corrupt neighbouring records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.basics import coalesce_zero, make_struct
from tallyhouse.functions.text import full_match
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.sieve import Sieve
from tallyhouse.session import tune_shuffle_partitions
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import materialize

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*+)'

# Patterns for a line that starts a record and ends inside a quoted field, a line that starts and
# ends inside a quoted field, and a line that starts inside a quoted field and ends the record.
_MULTILINE_START = rf'(?:{_FIELD},)*+"{_QUOTED}'
_MULTILINE_CONTINUATION = rf'{_QUOTED}(?:",{_MULTILINE_START})?'
_MULTILINE_END = rf'{_QUOTED}"(?:,{_FIELD})*+\r?'

_SPLIT_KEY = ["file_name", "split_start"]

# Approximate size of the bank's data as CSV relative to Parquet.
_CSV_TO_PARQUET_SIZE_RATIO = 4


@dataclass(frozen=True)
class CsvFiles:
    """Headers and raw records of a set of CSV files, not yet split into fields.

    Attributes:
        headers: ``entity``, ``file_name`` and ``header`` of each non-empty file.
        records: the ``csv_records`` landing table columns, plus each record's starting ``line``.
    """

    headers: DataFrame
    records: DataFrame


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    path_list = [paths] if isinstance(paths, str) else paths
    tune_shuffle_partitions(
        spark,
        sum(Location(spark, path).size() for path in path_list)
        // _CSV_TO_PARQUET_SIZE_RATIO,
    )
    text = col("value")
    transition = make_struct(
        opens=full_match(text, _MULTILINE_START),
        closes=full_match(text, _MULTILINE_END),
    )
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        text.alias("text"),
        when(
            text.contains('"') & ~full_match(text, _MULTILINE_CONTINUATION), transition
        ).alias("step"),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's file header and offsets from ``serial`` to line number and record id."""
    line_counts = lines.groupBy("entity", *_SPLIT_KEY).agg(
        count("*").alias("lines"), F.min("serial").alias("first")
    )
    line_counts = materialize(line_counts, "csv-line-counts")
    # Look up headers by serial. Selecting them in the aggregation above would sort every line.
    is_first_split = col("split_start") == 0
    file_key = ["entity", "file_name"]
    header_keys = line_counts.where(is_first_split).select(
        *file_key, col("first").alias("serial")
    )
    header_lines = (
        lines.where(is_first_split)
        .join(header_keys, header_keys.columns, "left_semi")
        .select(*file_key, "text")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offset_windows = {
        "line_shift": file_window,
        "id_shift": Window.orderBy(*_SPLIT_KEY),
    }
    header = regexp_replace("text", r'"|\r\z', "")
    # A file with CR-only line endings would otherwise be read as a header with no records.
    line_ending_error = raise_error(
        concat("file_name", lit(" has lines that end in CR alone"))
    )
    return line_counts.join(header_lines, file_key, "left").select(
        "entity",
        *_SPLIT_KEY,
        when(header.contains("\r"), line_ending_error)
        .otherwise(header)
        .alias("header"),
        *(
            (F.sum("lines").over(window) - col("lines") - col("first") + 1).alias(name)
            for name, window in offset_windows.items()
        ),
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate ``clears`` and ``flips`` over ``window``. A transition clears before it flips."""
    cumulative = transitions.withColumn("flipped", F.sum("flips").over(window))
    flips_before_clear = F.max(when(col("clears"), col("flipped") - col("flips"))).over(
        window
    )
    return cumulative.withColumns(
        {
            "clears": flips_before_clear.isNotNull(),
            "flips": (col("flipped") - coalesce_zero(flips_before_clear)) % 2,
        }
    )


def _group_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each line in a multiline record to that record's ``first_id``."""
    transitions = numbered_lines.where(col("step").isNotNull()).select(
        *_SPLIT_KEY,
        "record_id",
        "step.closes",
        (~(col("step.opens") & col("step.closes"))).alias("clears"),
        col("step.opens").cast("int").alias("flips"),
    )
    state = struct("record_id", "clears", "flips")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("record_id")
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    local_states = _compose_transitions(transitions, split_window).withColumns(
        {
            "before": lag(state).over(split_window),
            "next": lead("record_id").over(split_window),
        }
    )
    exit_states = _compose_transitions(
        local_states.where(col("next").isNull()), file_window
    )
    entry_states = exit_states.select(
        *_SPLIT_KEY, lag(state).over(file_window).alias("entry")
    )
    inherited_flips = when(col("before.clears"), 0).otherwise(
        coalesce_zero("entry.flips")
    )
    first_id = coalesce("before.record_id", "entry.record_id")
    return (
        local_states.join(entry_states, _SPLIT_KEY)
        .where(col("closes") & (inherited_flips != coalesce_zero("before.flips")))
        .select(first_id.alias("first_id"), explode(sequence(first_id, "record_id")))
        .toDF("first_id", "record_id")
    )


def _assemble_records(numbered_lines: DataFrame) -> DataFrame:
    multiline_ids = materialize(
        _group_multiline_records(numbered_lines), "csv-joined-lines"
    )
    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    candidates, single_line_records = Sieve.of(multiline_ids, "record_id").split(
        numbered_lines, "record_id"
    )
    multiline_records = (
        candidates.join(multiline_ids, "record_id")
        .groupBy(col("first_id").alias("record_id"), "file_name", "entity", "header")
        .agg(F.min("line").alias("line"), array_join(sorted_lines, "\n").alias("text"))
    )
    single_line_records = single_line_records.unionByName(
        candidates.join(multiline_ids, "record_id", "left_anti")
    )
    return single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )


def read_csv_files(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> CsvFiles:
    """Read each entity's files or folders in ``paths``, scanning them only once.

    The first line of a file is its header. LF and CRLF line endings may be mixed.
    """
    scans = {entity: _read_lines(spark, path) for entity, path in paths.items()}
    lines = materialize(union_with_label(scans, "entity"), "csv-lines")
    splits = materialize(_summarize_splits(lines), "csv-splits")
    numbered_lines = lines.join(splits, ["entity", *_SPLIT_KEY]).withColumns(
        {
            "record_id": col("serial") + col("id_shift"),
            "line": col("serial") + col("line_shift"),
        }
    )
    text = col("text")
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return CsvFiles(
        headers=splits.where(col("split_start") == 0).select(
            "entity", "file_name", "header"
        ),
        records=_assemble_records(numbered_lines.where(col("line") > 1))
        .withColumn("record_text", without_trailing_cr)
        .select("record_id", "file_name", "entity", "header", "record_text", "line"),
    )
