"""Detect and redact credentials, including parts that are only recognisable from context.

High-confidence (``certain``) matches are identified by their format or key name alone.
Low-confidence matches, such as a user name, a short password, a random-looking key or a host, are
harmless unless the rest of a credential is nearby. Each candidate is an interval of its text. For
each low-confidence candidate, an interval join finds the nearby parts in the same scope: a
paragraph or a section of a configuration file. A high-confidence identifier confirms every secret
in its scope, regardless of distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.basics import any_of, make_struct, integer_divide
from tallyhouse.llm.columns import unnest_columns, nest_columns, let
from tallyhouse.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one part of a credential.

    Attributes:
        pattern: regex with a single capture group, which captures the part and ends the match.
        clues: case-insensitive prefilter keywords that let most texts skip the regex. Every match
            must contain at least one.
        certain: whether a match is high-confidence, and so reported without supporting context.
        accept: validation regex for the captured part. A rejected match still consumes its text.
    """

    kind: str
    role: str | None
    pattern: str
    clues: Sequence[str] = ("",)
    certain: bool = False
    accept: str = ""

    def occurs_in(self, text: Column, lower_text: Column) -> Column:
        return any_of(map(lower_text.contains, self.clues)) & text.rlike(self.pattern)


def _assignment_detector(
    kind: str, role: str, names: str, value_pattern: str, **kwargs: object
) -> Detector:
    """Build a detector for ``value_pattern`` assigned to any of the space-separated ``names``."""
    pattern = rf"""(?i)(?:{"|".join(names.split())})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return Detector(kind, role, pattern, names.split(), **kwargs)


_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"

# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    _assignment_detector(
        "assign",
        SECRET,
        "password passwd secret token api_key apikey",
        "[A-Za-z0-9+/_.=-]+",
        certain=True,
        accept=".{8}",
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{12,})", ["akia"], certain=True),
    Detector("hex", SECRET, "([0-9a-f]{32,})", certain=True),
    _assignment_detector(
        "account",
        IDENTIFIER,
        "user username user_name userid user_id login clientid client_id keyid key_id",
        "[A-Za-z0-9_.@-]{3,}",
    ),
    Detector("account", IDENTIFIER, r"://([^\s:/@]+)(?=:[^\s/@]+@)", ["://"]),
    _assignment_detector(
        "password",
        SECRET,
        "pass password passwd passphrase pwd secret accesskey access_key",
        r"""[^\s"',;]{4,}""",
    ),
    Detector("password", SECRET, r"://[^\s:/@]+:([^\s/@]+)(?=@)", ["://"]),
    Detector("endpoint", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST_PATTERN})", ["://"]),
    _assignment_detector(
        "endpoint", ENDPOINT, "host hostname server", rf"(?![a-z]+://){_HOST_PATTERN}"
    ),
    Detector(
        "key",
        SECRET,
        "([A-Za-z0-9+/_-]{20,}={0,2})",
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
)

_SCOPE_BREAK = Detector(
    "break", None, r"(\n[\x20\t\r]*\n|\n\[[^\]\n]{1,80}\](?=\r?\n))"
)
_SPAN_FIELDS = ("kind", "start", "end", "byte_start", "byte_end", "match_start")


def _find_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Return all matches, each with its end offset relative to the end of the previous match."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("part"),
    )
    return transform(
        F.filter(matches, lambda entry: entry["match"].isNotNull()),
        lambda entry, index: make_struct(
            rank=rank,
            number=index,
            accepted=entry["part"].rlike(detector.accept),
            chars=length(entry["part"]),
            bytes=octet_length(entry["part"]),
            match_chars=length(entry["match"]),
            char_step=length(entry["gap"]) + length(entry["match"]),
            byte_step=octet_length(entry["gap"]) + octet_length(entry["match"]),
        ),
    )


def _find_candidates(
    flagged_docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per candidate part, with its document ``serial``, span, role and ``scope``."""
    detectors = (*detectors, _SCOPE_BREAK)
    text = col("row.text")

    def run_detectors(lower_text: Column) -> Column:
        match_arrays = (
            when(
                detector.occurs_in(text, lower_text),
                _find_matches(text, rank, detector),
            ).otherwise(array())
            for rank, detector in enumerate(detectors)
        )
        return concat(*match_arrays)

    matches = flagged_docs.select("serial", inline(let(lower(text), run_detectors)))
    detector_window = Window.partitionBy("serial", "rank").orderBy("number")
    end = F.sum("char_step").over(detector_window)
    byte_end = F.sum("byte_step").over(detector_window)
    detector_columns = {
        attr: lit([getattr(detector, attr) for detector in detectors])[col("rank")]
        for attr in ("kind", "role", "certain")
    }
    spans = (
        matches.repartition("serial")
        .withColumns({"end": end, "byte_end": byte_end, **detector_columns})
        .withColumn("start", col("end") - col("chars"))
        .withColumn("byte_start", col("byte_end") - col("bytes"))
        .withColumn("match_start", col("end") - col("match_chars"))
        .where("accepted")
    )
    doc_window = Window.partitionBy("serial").orderBy("start", "rank")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    # A low-confidence match contained in another match is a duplicate of the same part.
    is_new = col("certain") | (col("end") > coalesce("covered", lit(0)))
    return (
        spans.withColumn("scope", count_if(isnull("role")).over(preceding_rows))
        .withColumn(
            "covered", F.max(when(isnotnull("role"), col("end"))).over(preceding_rows)
        )
        .where(isnotnull("role") & is_new)
        .select("serial", "scope", "rank", "role", "certain", *_SPAN_FIELDS)
    )


def _confirm_by_scope(candidates: DataFrame) -> DataFrame:
    """Mark a secret as ``certain`` if a high-confidence identifier is anywhere in its scope."""
    scope_window = Window.partitionBy("serial", "scope")
    has_identifier = bool_or(col("certain") & (col("role") == IDENTIFIER)).over(
        scope_window
    )
    return candidates.withColumn(
        "certain", col("certain") | ((col("role") == SECRET) & has_identifier)
    )


def _confirm_by_proximity(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return the low-confidence candidates that have complementary parts nearby in the same scope.

    Nearby means within ``max_distance`` characters. Intervals are joined on the bins of that width
    that they overlap. A bin holds only a few candidates, so the join is linear in the text length.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        low = greatest(col("start") - margin, lit(0))
        high = col("end") + margin
        bins = sequence(
            integer_divide(low, max_distance), integer_divide(high, max_distance)
        )
        return df.withColumn("bin", explode(bins))

    neighbours = explode_bins(candidates, 0).select(
        "serial",
        "scope",
        "bin",
        struct("role", "certain", "start", "end").alias("near"),
    )
    gap = greatest(col("near.start") - col("end"), col("start") - col("near.end"))
    pairs = explode_bins(candidates.where(~col("certain")), max_distance).join(
        neighbours, ["serial", "scope", "bin"]
    )
    has_identifier = bool_or(col("near.role") == IDENTIFIER)
    has_secret = bool_or(col("near.role") == SECRET)
    has_certain_secret = bool_or((col("near.role") == SECRET) & col("near.certain"))
    is_complete = (
        when(col("role") == SECRET, has_identifier)
        .when(col("role") == IDENTIFIER, has_secret)
        .otherwise(has_certain_secret | (has_secret & has_identifier))
    )
    by_candidate = pairs.where(gap.between(0, max_distance)).groupBy(
        *candidates.columns
    )
    return (
        by_candidate.agg(is_complete.alias("complete"))
        .where("complete")
        .drop("complete")
    )


def find_secrets(
    docs: DataFrame, max_distance: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add ``spans``: all credential parts in ``text``, ordered by start and then by detector.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the equivalent
    byte offsets. These cover only the captured part; ``match_start`` is the code point offset of
    the full match, such as the key name of an assignment.

    High-confidence matches are always reported, and may overlap. A low-confidence secret is
    promoted to high confidence if its scope contains a high-confidence identifier. Among the
    remaining matches, a secret needs an identifier within ``max_distance`` characters, and vice
    versa. An endpoint needs both, or a high-confidence secret.

    Null and empty texts have no spans. Ids are not used, so null ids and duplicate rows are scanned
    normally. Texts with neither a high-confidence match nor an identifier are never shuffled.
    """
    if max_distance < 1:
        raise ValueError("reach must be at least 1")
    nested_docs = nest_columns(docs)
    text = col("row.text")
    triggers = [
        detector
        for detector in detectors
        if detector.certain or detector.role == IDENTIFIER
    ]
    is_flagged = let(
        lower(text),
        lambda lower_text: any_of(
            detector.occurs_in(text, lower_text) for detector in triggers
        ),
    )
    flagged_docs = nested_docs.where(is_flagged).withColumn(
        "serial", monotonically_increasing_id()
    )
    flagged_docs = materialize(flagged_docs, "suspects")
    candidates = materialize(
        _confirm_by_scope(_find_candidates(flagged_docs, detectors)), "credential-parts"
    )
    findings = candidates.where("certain").unionByName(
        _confirm_by_proximity(candidates, max_distance)
    )
    span_list = collect_list(
        struct("start", "rank", struct(*_SPAN_FIELDS).alias("span"))
    )
    spans = findings.groupBy("serial").agg(sort_array(span_list)["span"].alias("spans"))
    scanned_docs = flagged_docs.join(spans, "serial", "left").drop("serial")
    all_docs = scanned_docs.unionByName(
        nested_docs.where(~is_flagged), allowMissingColumns=True
    )
    return unnest_columns(
        all_docs.withColumn("spans", coalesce("spans", array())), "spans"
    )


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each of the ``spans`` in ``text`` with ``mask``, merging overlapping spans."""

    def apply_mask(text_bytes: Column) -> Column:
        # With starts and ends sorted separately, the gap from an end to the next start is in no span.
        gap_starts = concat(array(lit(0)), sort_array(spans["byte_end"]))
        gap_ends = concat(spans["byte_start"], array(length(text_bytes)))
        unmasked_segments = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: when(
                start <= end, text_bytes.substr(start + 1, end - start).cast("string")
            ),
        )
        return array_join(unmasked_segments, mask)

    text_bytes = make_valid_utf8(text).cast("binary")
    return when(size(spans) > 0, let(text_bytes, apply_mask)).otherwise(text)
