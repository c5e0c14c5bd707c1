"""Row-level expressions on times, amounts and fraud probabilities. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    pmod,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

DECISION_THRESHOLD = 0.5

# Epsilon for clipping probabilities away from 0 and 1 before taking the logarithm.
PROBABILITY_MARGIN = 2.0**-52


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def period_number(seconds: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a time. Times before the origin have a negative index."""
    return floor(_to_column(seconds) / period_seconds)


def hour_of_day(seconds: Column | str) -> Column:
    """Return the hour (0-23) of a time given in seconds since a reference midnight. Negative times wrap around."""
    return period_number(pmod(_to_column(seconds), lit(DAY)), HOUR).cast("int")


def is_positive(amount: Column | str) -> Column:
    """Check whether an amount is positive. NaN is excluded explicitly because Spark orders it above every number."""
    amount = _to_column(amount)
    return amount.isNotNull() & (amount > 0) & ~isnan(amount)


def log_amount(amount: Column | str) -> Column:
    """Return the natural logarithm of an amount, or null if the amount is not positive."""
    return when(is_positive(amount), log(_to_column(amount)))


def is_probability(score: Column | str) -> Column:
    """Check whether a score is in [0, 1]. Scoring services log out-of-range values after an error."""
    return _to_column(score).between(0.0, 1.0)


def threshold_predict(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability exceeds the threshold, 0 if it does not, and null if it is null."""
    return (_to_column(probability) > threshold).cast("int")


def negative_log_probability(
    probability: Column | str, epsilon: float = PROBABILITY_MARGIN
) -> Column:
    """Return the negative log probability, clipping the input to keep the result finite."""
    return -log(
        least(greatest(_to_column(probability), lit(epsilon)), lit(1 - epsilon))
    )


def row_log_loss(label: Column | str, probability: Column | str) -> Column:
    """Return the per-row log loss: the ``negative_log_probability`` of the true class."""
    probability = _to_column(probability)
    return negative_log_probability(
        when(_to_column(label) == 1, probability).otherwise(1 - probability)
    )
