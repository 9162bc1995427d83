"""Z-score standardisation, to make columns with different units comparable."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from almanark.operators.moments import compute_moments


@dataclass(frozen=True)
class Scaling:
    """Per-column means and population standard deviations used for standardisation."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str]) -> "Scaling":
        moments = compute_moments(df, columns)
        return Scaling(list(columns), moments.mean.tolist(), moments.deviation.tolist())

    def coordinates(self) -> list[Column]:
        """Return the z-score of each column, or 0 for a constant column."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def point(self) -> Column:
        """Return the z-scores as a single array column."""
        return array(*self.coordinates())
