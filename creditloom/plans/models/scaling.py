"""Feature standardization using fitted means and standard deviations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    names: Sequence[str]
    means: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], stddev_fn: Callable[[str], Column]
    ) -> "Scaling":
        """Fit in a single aggregation; ``stddev_fn`` computes the sample or population standard deviation."""
        stddev_exprs = [
            F.when(F.min(name) < F.max(name), stddev_fn(name)).otherwise(0.0)
            for name in names
        ]
        means, stddevs = df.agg(
            F.array(*map(F.avg, names)), F.array(*stddev_exprs)
        ).first()
        return cls(list(names), means, stddevs)

    def standardized(self) -> list[Column]:
        """Return a z-score column for each feature; constant features map to 0."""
        return [
            ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, mean, stddev in zip(
                self.names, self.means, self.spreads, strict=True
            )
        ]
