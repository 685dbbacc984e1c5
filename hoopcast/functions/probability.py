"""Column expressions for win probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, floor, greatest, lit, log, when

MIN_PROBABILITY = 1e-15
LOG_ODDS_PER_POINT = 0.1


def is_probability(pred: Column) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return coalesce(pred.between(0.0, 1.0), lit(False))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def margin_win_probability(margin_diff: Column) -> Column:
    """Return a team's win probability, given its mean scoring margin minus its opponent's."""
    return sigmoid(LOG_ODDS_PER_POINT * margin_diff)


def complement_if(condition: Column, probability: Column) -> Column:
    """Flip a probability or 0/1 outcome to the opponent's perspective where `condition` is true."""
    return when(condition, 1 - probability).otherwise(probability)


def predicted_class(pred: Column, threshold: float = 0.5) -> Column:
    return (pred > threshold).cast("int")


def negative_log_likelihood(probability: Column) -> Column:
    """Return the log loss, given the probability assigned to the observed outcome."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def odds_bucket(pred: Column, resolution: int) -> Column:
    """Return a bucket index that is monotonically non-decreasing in `pred`.

    Buckets have equal width in log odds, which also spreads out confident predictions near 0 and 1.
    There are at most 70 * `resolution` buckets.
    """
    return floor(
        (negative_log_likelihood(1 - pred) - negative_log_likelihood(pred)) * resolution
    )
