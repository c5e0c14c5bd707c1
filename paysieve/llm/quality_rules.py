"""Quality rules with thresholds calibrated to bound the false-rejection rate in every stratum.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled documents are used to fit increasingly
strict threshold levels, each covering all rules. The rest form the holdout set. Each stratum advances through the
levels while an exact binomial test on its good holdout documents shows the false-rejection rate is within the limit.
Fixed-sequence testing needs no correction across levels, and a Bonferroni correction is applied across strata.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from paysieve.llm.signals import text_signals, join_quality_labels
from paysieve.workspace import stored

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
# Each rule rejects texts whose signal exceeds a threshold, chosen between 0 and the value given here.
RULES = {
    "symbol_share": 1.0,
    "exclamation_share": 1.0,
    "upper_share": 1.0,
    "digit_share": 1.0,
    "dup_line_share": 1.0,
    "repeat_share": 1.0,
    "word_length": 50.0,
}
GRID_STEPS = 1000
# For each level, the number of bad documents that must be rejected to offset one false rejection.
FALSE_REJECTION_COSTS = (64, 32, 16, 8, 4, 2, 1)
MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's false-rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection and confidence must lie strictly between 0 and 1"
            )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper confidence bound on the failure rate at significance level ``alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom = np.append(0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    low, high = failures / trials, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(alpha) else (low, rate)
    return high


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the ``text_signals`` columns, the filter decision and its diagnostics for each input row.

    ``base_failed`` flags texts that are null, have fewer than ``MIN_WORDS`` words, or have too many repeated words.
    These are never ``kept`` and are excluded from calibration, so the guarantee covers only the remaining rows. For
    those, ``failed_rules`` lists the rules whose thresholds are exceeded, ``rung`` is the strictness level selected
    for the stratum, and ``risk_bound`` is the upper bound on that level's false-rejection rate.

    Null is treated as its own stratum. A stratum with too few good labels to certify any level gets ``rung`` 0 and a
    null bound, so only the base checks apply. ``labels`` has ``doc_id`` and ``quality``; see ``join_quality_labels``
    for label edge cases.
    """
    signals = text_signals(docs, col(stratum_col).cast("string").alias("stratum"))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    signals = stored(
        signals.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        ),
        "signals",
    )

    labelled = join_quality_labels(
        signals.where(~col("base_failed")).select("doc_id", "stratum", *RULES), labels
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(3)) > 0
    thresholds = propose_thresholds(labelled.where(~is_holdout))
    levels = stored(
        calibrate_thresholds(
            labelled.where(is_holdout & (col("quality") == 1)), thresholds, limit
        ),
        "rungs",
    )

    # Above the broadcast limit, adaptive query execution splits the skewed partitions of a dominant stratum.
    levels = broadcast(levels) if levels.count() <= MAX_BROADCAST_STRATA else levels
    result = signals.join(
        levels, signals["stratum"].eqNullSafe(levels["stratum"]), "left"
    ).drop(levels["stratum"])
    result = result.withColumn("rung", coalesce("rung", lit(0)))
    failed_rules = [
        when(_count_thresholds_passed(rule, thresholds) < col("rung"), rule)
        for rule in RULES
    ]
    result = result.withColumn("failed_rules", concat_ws(",", *failed_rules))
    return result.withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))


def propose_thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Return non-increasing candidate thresholds for each rule, one per false-rejection cost.

    Each threshold maximises the cost-weighted gain, or is infinity if no gain is positive. Ties go to the middle
    threshold, which leaves a margin on both sides.
    """
    bins = [
        least(ceil(col(rule) * (GRID_STEPS / max_value)), lit(GRID_STEPS + 1))
        for rule, max_value in RULES.items()
    ]
    bin_counts = (
        labelled.select("quality", posexplode(array(*bins)))
        .groupBy("pos", "quality", "col")
        .count()
    )
    histograms = np.zeros((len(RULES), 2, GRID_STEPS + 2), np.int64)
    for rule, quality, bin_idx, count in bin_counts.collect():
        histograms[rule, quality, bin_idx] = count
    rejection_counts = histograms.sum(axis=2, keepdims=True) - histograms.cumsum(axis=2)

    def select_best_bin(gains: np.ndarray) -> float:
        best_bins = np.flatnonzero(gains == gains.max())
        return best_bins[len(best_bins) // 2] if gains.max() > 0 else np.inf

    return {
        rule: np.minimum.accumulate(
            [
                select_best_bin(n_bad - cost * n_good) * max_value / GRID_STEPS
                for cost in FALSE_REJECTION_COSTS
            ]
        ).tolist()
        for (rule, max_value), (n_bad, n_good) in zip(RULES.items(), rejection_counts)
    }


def calibrate_thresholds(
    good_docs: DataFrame, thresholds: dict[str, list[float]], limit: RiskLimit
) -> DataFrame:
    """Return each stratum's strictest certified level (``rung``) and ``risk_bound``, using good holdout documents."""
    levels_passed = array_min(
        array(*[_count_thresholds_passed(rule, thresholds) for rule in thresholds])
    )
    n_levels = max(map(len, thresholds.values()))
    failures = array(*[count_if(col("passed") <= level) for level in range(n_levels)])
    strata = good_docs.select("stratum", levels_passed.alias("passed")).groupBy(
        "stratum"
    )
    strata = stored(
        strata.agg(F.count("*").alias("trials"), failures.alias("failures")), "strata"
    )
    alpha = (1 - limit.confidence) / max(strata.count(), 1)

    def calibrate_stratum(stats: dict) -> dict:
        result = {"stratum": stats["stratum"], "rung": 0, "risk_bound": None}
        for level, failures in enumerate(stats["failures"], 1):
            bound = binomial_upper_bound(failures, stats["trials"], alpha)
            if bound > limit.false_rejection:
                break
            result |= {"rung": level, "risk_bound": bound}
        return result

    def calibrate_batches(batches):
        schema = pa.schema(
            {"stratum": pa.string(), "rung": pa.int32(), "risk_bound": pa.float64()}
        )
        return (
            pa.RecordBatch.from_pylist(
                [calibrate_stratum(row) for row in batch.to_pylist()], schema
            )
            for batch in batches
        )

    return strata.mapInArrow(
        calibrate_batches, "stratum string, rung int, risk_bound double"
    )


def _count_thresholds_passed(rule: str, thresholds: dict[str, list[float]]) -> Column:
    return sum((col(rule) <= threshold).cast("int") for threshold in thresholds[rule])
