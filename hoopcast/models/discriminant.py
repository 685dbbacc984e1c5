"""Incremental linear discriminant analysis (LDA) for streaming data.

The sufficient statistics are the sums of the outer product of v with itself over all games, where
v is 1 followed by the winner-minus-loser difference in each feature. Updates are exact and
independent of how the games are batched.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

# Prior strength: the number of pseudo-observations with no correlation between features and result.
PRIOR_EXAMPLES = 50


def moment_sums(features: Sequence[str]) -> Column:
    """Return an aggregate summing outer(v, v), from team 1's feature differences and `result`."""
    winner_sign = 2.0 * col("result") - 1
    v = [lit(1.0), *(winner_sign * col(feature) for feature in features)]
    return array(*(array(*(F.sum(left * right) for right in v)) for left in v))


def weights(moments: np.ndarray) -> np.ndarray:
    """Return the log-odds coefficient of each feature.

    Assumes winners' and losers' feature differences are Gaussian, with opposite means and a shared
    covariance.
    """
    count = moments[0, 0] + PRIOR_EXAMPLES
    mean = moments[0, 1:] / count
    second_moments = (moments[1:, 1:] + PRIOR_EXAMPLES * np.eye(len(mean))) / count
    return 2 * np.linalg.solve(second_moments - np.outer(mean, mean), mean)
