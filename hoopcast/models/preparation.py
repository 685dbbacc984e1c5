"""Feature preprocessing: null imputation followed by scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from hoopcast.operators.scaling import fit_medians, fit_scaling

# Floating-point sums depend on row order, so round fitted statistics to keep trees reproducible.
DECIMALS = 10


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Per-feature imputation and scaling parameters.

    `fill_values` is `None` for an all-null feature, which is excluded from the model inputs.
    `scaling` holds the mean and standard deviation of each standardized feature.
    """

    fill_values: dict[str, float | None]
    scaling: dict[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def zeros(cls, features: Sequence[str]) -> FeaturePreprocessor:
        return cls(dict.fromkeys(features, 0.0))

    @classmethod
    def medians(
        cls, df: DataFrame, features: Sequence[str]
    ) -> dict[str, FeaturePreprocessor]:
        """Fit an exact-median imputer for each league that has any non-null values."""
        return {
            row.league: cls({name: row[f"{name}_median"] for name in features})
            for row in fit_medians(df, features).collect()
        }

    @classmethod
    def means(
        cls, league_df: DataFrame, features: Sequence[str]
    ) -> FeaturePreprocessor:
        return cls(cls.standardized(league_df, features).fill_values)

    @classmethod
    def standardized(
        cls, league_df: DataFrame, features: Sequence[str]
    ) -> FeaturePreprocessor:
        """Fit mean imputation and scaling to zero mean and unit population standard deviation."""
        raw_stats = fit_scaling(league_df, features, keys=()).first().asDict()
        stats = {
            name: value and round(value, DECIMALS) for name, value in raw_stats.items()
        }
        means = {name: stats[f"{name}_mean"] for name in features}
        return cls(
            means,
            {name: [means[name], stats[f"{name}_deviation"]] for name in features},
        )

    @property
    def features(self) -> list[str]:
        """The model's input feature names, in order."""
        return [name for name, value in self.fill_values.items() if value is not None]

    def inputs(self) -> list[Column]:
        return [self._input(name).alias(name) for name in self.features]

    def _input(self, feature: str) -> Column:
        mean, stddev = self.scaling.get(feature, (0.0, 1.0))
        return (coalesce(feature, lit(self.fill_values[feature])) - mean) / stddev
