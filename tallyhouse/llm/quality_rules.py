"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is from Angelopoulos et al., "Learn then Test" (2021). Every rule has a fixed grid of
cutoffs, from lenient to strict. The bad examples and a fraction of the good ones form a tuning set
that determines each rule's maximum step. The remaining good examples are a holdout. In each stratum
the rules are tightened together, one step at a time, as long as an exact binomial test on the
holdout shows that the false rejection rate is within the limit. Fixed-sequence testing needs no
correction across steps, and a Bonferroni correction is applied across strata.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    reflect,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.basics import make_struct, sum_or_zero
from tallyhouse.llm.columns import unnest_columns, nest_columns, uniform
from tallyhouse.llm.labels import resolve_labels
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.sources.scratch import materialize

NUM_STEPS = 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_NEVER_REJECT_STEP = NUM_STEPS + 1


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio of two of its statistics exceeds a cutoff."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, step: int) -> float:
        """Return the cutoff at ``step``, from 1 (most lenient) to ``NUM_STEPS`` (strictest)."""
        return self.lenient * (self.strict / self.lenient) ** (
            (step - 1) / (NUM_STEPS - 1)
        )

    def first_rejecting_step(self) -> Column:
        """Return the first step that rejects a document, or ``NUM_STEPS + 1`` if none does."""
        ratio = try_divide(self.numerator, self.denominator)
        cutoffs = lit([self.cutoff(step) for step in range(1, NUM_STEPS + 1)])
        return _NEVER_REJECT_STEP - size(
            F.filter(cutoffs, lambda cutoff: ratio > cutoff)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.2),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.2),
    Rule("long_words", "word_chars", "n_words", lenient=20.0, strict=8.0),
    Rule("short_words", "n_words", "word_chars", lenient=1 / 1.5, strict=1 / 3.5),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """An upper bound on the fraction of good documents rejected in each stratum.

    With probability ``confidence``, no stratum's rate exceeds ``false_rejection``. The bound covers
    the calibrated rules, among documents that pass the base checks. Strata with fewer than
    ``min_holdout`` good holdout documents are pooled, and the bound holds for the pool as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    min_holdout: int = 100


@dataclass(frozen=True)
class Thresholds:
    """Calibrated thresholds. Each rule applies at the lower of its own step and the stratum's.

    Attributes:
        useful_steps: the maximum step for each selected rule.
        strata: ``stratum``, a ``pooled`` flag, the ``holdout`` size, the validated ``step``
            (0 for none), and the ``false_rejections`` and ``p_value`` at that step.
    """

    stratum: str
    useful_steps: Mapping[Rule, int]
    strata: DataFrame


def fails_base_checks() -> Column:
    """Return whether a document is too short or too repetitive to keep under any calibration."""
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF using the regularized incomplete beta function."""
    arguments = (lit(1 - probability), trials - successes, successes + 1)
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        *(argument.cast("double") for argument in arguments),
    )
    return when(successes < trials, beta.cast("double")).otherwise(1.0)


def _min_rejecting_step(max_steps: Mapping[Rule, int]) -> Column:
    """Return the lowest step at which any rule rejects, from the per-rule ``steps`` struct."""
    steps = (
        (col("steps")[rule.name], max_step) for rule, max_step in max_steps.items()
    )
    eligible_steps = (when(step <= max_step, step) for step, max_step in steps)
    return array_min(array(lit(_NEVER_REJECT_STEP), *eligible_steps))


def _rejecting_steps_by_rule(rules: Sequence[Rule]) -> Column:
    return make_struct(**{rule.name: rule.first_rejecting_step() for rule in rules})


def _explode_steps(df: DataFrame) -> DataFrame:
    return df.withColumn("step", explode(sequence(lit(1), lit(NUM_STEPS))))


def _select_rules(
    examples: DataFrame, rules: Sequence[Rule], good_weight: float
) -> dict[Rule, int]:
    """Greedily select the rule with the highest gain until no rule has a positive gain.

    Gain is the number of newly rejected bad documents minus the weighted number of good ones. When
    steps tie, the middle one is chosen because it has the largest margin from both classes.
    """
    row_gain = col("count") * when(col("good"), -good_weight).otherwise(1.0)
    selected: dict[Rule, int] = {}
    while candidates := [rule for rule in rules if rule not in selected]:
        remaining = _explode_steps(
            examples.where(_min_rejecting_step(selected) == _NEVER_REJECT_STEP)
        )
        rejected_by_rule = {
            rule.name: col("steps")[rule.name] <= col("step") for rule in candidates
        }
        gain_exprs = (
            sum_or_zero(when(is_rejected, row_gain)).alias(name)
            for name, is_rejected in rejected_by_rule.items()
        )
        gains = sorted(remaining.groupBy("step").agg(*gain_exprs).collect())
        best_gains = {
            rule: max((gain[rule.name] for gain in gains), default=0)
            for rule in candidates
        }
        rule = max(candidates, key=best_gains.get)
        if best_gains[rule] <= 0:
            break
        tied_steps = [
            gain.step for gain in gains if gain[rule.name] == best_gains[rule]
        ]
        selected[rule] = tied_steps[len(tied_steps) // 2]
    return selected


def _validate_on_holdout(
    holdout: DataFrame, max_steps: Mapping[Rule, int], bound: FalseRejectionBound
) -> DataFrame:
    rejected_count = when(_min_rejecting_step(max_steps) <= col("step"), col("count"))
    by_stratum = _explode_steps(holdout).groupBy("stratum", "step")
    stratum_counts = by_stratum.agg(
        F.sum("count").alias("n"), sum_or_zero(rejected_count).alias("rejected")
    )
    is_pooled = col("n") < bound.min_holdout
    groups = stratum_counts.groupBy(
        when(~is_pooled, col("stratum")).alias("stratum"),
        is_pooled.alias("pooled"),
        "step",
    ).agg(F.sum("n").alias("holdout"), F.sum("rejected").alias("false_rejections"))
    alpha = (1 - bound.confidence) / max(groups.count() // NUM_STEPS, 1)
    p_value = binomial_cdf(
        col("false_rejections"), col("holdout"), bound.false_rejection
    )
    # Stricter steps reject more, so the steps that pass are those before the first failure.
    passing_step = when(
        col("p_value") <= alpha, struct("step", "false_rejections", "p_value")
    )
    return (
        groups.withColumn("p_value", p_value)
        .groupBy("stratum", "pooled", "holdout")
        .agg(F.max(passing_step).alias("last"))
        .select("stratum", "pooled", "holdout", "last.*")
        .fillna(0, ["step", "false_rejections"])
    )


def calibrate(
    doc_stats: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[Rule] = RULES,
    tuning_fraction: float = 0.2,
    seed: int = 0,
) -> Thresholds:
    """Calibrate cutoffs on all labelled rows of ``doc_stats``, the output of ``with_statistics``.

    Null is treated as a regular stratum. Duplicate rows are each counted, and rows with a null id
    are unlabelled. No rule applies where there are too few labels to establish the bound.

    Args:
        labels: document labels in the format accepted by ``resolve_labels``.
        tuning_fraction: the fraction of good examples used for tuning rather than held out.
    """
    examples = doc_stats.where(~fails_base_checks()).select(
        "doc_id",
        col(stratum).alias("stratum"),
        _rejecting_steps_by_rule(rules).alias("steps"),
    )
    is_holdout = col("good") & (uniform(seed, "holdout", "doc_id") >= tuning_fraction)
    labelled = examples.join(
        resolve_labels(labels), skew_join_condition("doc_id", "labelled_id")
    )
    counts = labelled.groupBy(
        "stratum", "steps", "good", is_holdout.alias("held_out")
    ).count()
    counts = materialize(counts, "quality-examples")
    max_steps = _select_rules(
        counts.where(~col("held_out")), rules, good_weight=1 / tuning_fraction
    )
    strata = _validate_on_holdout(counts.where("held_out"), max_steps, bound)
    return Thresholds(stratum, max_steps, materialize(strata, "quality-strata"))


def apply_quality_rules(doc_stats: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed`` and ``kept`` flags to the output of ``with_statistics``.

    Null and empty texts fail the base checks. Strata not seen during calibration fall back to the
    pooled thresholds. A ratio equal to its cutoff passes.
    """
    pooled_row = thresholds.strata.where("pooled").first()
    stratum_steps = thresholds.strata.where(~col("pooled")).select(
        col("stratum").alias("known"), "step"
    )
    nested_docs = nest_columns(
        doc_stats,
        stratum=col(thresholds.stratum),
        base_failed=fails_base_checks(),
        steps=_rejecting_steps_by_rule(list(thresholds.useful_steps)),
    )
    step = coalesce("step", lit(pooled_row.step if pooled_row else 0))
    passes_checks = ~col("base_failed") & (
        step < _min_rejecting_step(thresholds.useful_steps)
    )
    flagged_docs = nested_docs.join(
        stratum_steps, skew_join_condition("stratum", "known"), "left"
    ).withColumn("kept", passes_checks)
    return unnest_columns(flagged_docs, "base_failed", "kept")
