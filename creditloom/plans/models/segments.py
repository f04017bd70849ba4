"""Customer segmentation using k-means on income and debt features.

Centroids are initialized from eight rule-based groups (income, debt-to-income ratio and credit
utilization each above or below average) rather than at random, so the result is reproducible and
no worse than that baseline. MLlib's DataFrame k-means does not accept initial centroids.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import has_valid_dti
from creditloom.operators.sizing import repartition_if_mid_sized
from creditloom.plans.models.scaling import Scaling
from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import Scratch

FEATURE_COLUMNS = ("log_income", "dti", "revol_util", "open_acc")
Points = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model. ``centres`` are the centroids used for assignment; ``means`` are the cluster means."""

    scaling: Scaling
    centres: Points
    means: Points

    @classmethod
    def fit(cls, snapshots: DataFrame, tolerance: float = 0.02) -> "Segmentation":
        """Run k-means until the fraction of applicants that would be reassigned is at most ``tolerance``.

        Each iteration is a single aggregation that returns one row per segment.
        """
        with Scratch(snapshots.sparkSession, "points") as scratch:
            features = scratch.keep(
                _extract_features(
                    repartition_if_mid_sized(snapshots, "application_id")
                ).drop("application_id")
            )
            scaling = Scaling.fit(features, FEATURE_COLUMNS, F.stddev_pop)
            points = features.select(*scaling.standardized())
            initial_centroids = [
                [*signs, 0.0] for signs in product((-1.0, 1.0), repeat=3)
            ]
            centroids, _ = _update_centroids(
                points, initial_centroids, initial_centroids
            )
            means, _ = _update_centroids(points, centroids, centroids)
            while True:
                next_means, reassigned_fraction = _update_centroids(
                    points, means, centroids
                )
                if reassigned_fraction <= tolerance:
                    return cls(scaling, centroids, means)
                centroids, means = means, next_means

    @classmethod
    def load(cls, spark: SparkSession, file: str) -> "Segmentation":
        params = json.loads(FileSystem(spark, file).read_text(file))
        return cls(Scaling(**params["scaling"]), params["centres"], params["means"])

    def save(self, spark: SparkSession, file: str) -> None:
        FileSystem(spark, file).write_text(file, json.dumps(asdict(self)), replace=True)

    def assign(self, snapshots: DataFrame) -> DataFrame:
        """Return each valid applicant's ``segment`` and ``distance`` to the segment mean. Supports unseen applicants."""
        points = _extract_features(snapshots).select(
            "application_id", *self.scaling.standardized()
        )
        segment_mean = [
            F.get(F.lit(list(feature_means)), "segment")
            for feature_means in zip(*self.means, strict=True)
        ]
        offsets = [
            F.col(name) - mean
            for name, mean in zip(FEATURE_COLUMNS, segment_mean, strict=True)
        ]
        distance = F.sqrt(sum(offset * offset for offset in offsets)).alias("distance")
        return points.withColumn(
            "segment", _find_nearest_centroid(self.centres)
        ).select("application_id", "segment", distance)


def _extract_features(snapshots: DataFrame) -> DataFrame:
    valid_snapshots = snapshots.filter(
        (F.col("annual_inc") > 0) & has_valid_dti()
    ).withColumn("log_income", F.log("annual_inc"))
    return valid_snapshots.select(
        "application_id", *(F.col(name).cast("double") for name in FEATURE_COLUMNS)
    ).dropna()


def _find_nearest_centroid(centroids: Points) -> Column:
    """Return the index of the nearest centroid by minimizing ``|c|^2 / 2 - c . x``. Ties go to the lowest index."""
    costs = ", ".join(
        f"{sum(value * value for value in centroid) / 2!r}D"
        + "".join(
            f" - ({value!r}D) * {name}"
            for value, name in zip(centroid, FEATURE_COLUMNS, strict=True)
        )
        for centroid in centroids
    )
    return F.expr(f"int(array_position(array({costs}), least({costs}))) - 1")


def _update_centroids(
    points: DataFrame, centroids: Points, previous_centroids: Points
) -> tuple[Points, float]:
    """Return each cluster's mean and the fraction of points reassigned relative to ``previous_centroids``."""
    clusters = (
        points.withColumns(
            {
                "segment": _find_nearest_centroid(centroids),
                "former": _find_nearest_centroid(previous_centroids),
            }
        )
        .groupBy("segment")
        .agg(
            F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(F.col("segment") != F.col("former")).alias("moved"),
        )
        .collect()
    )
    means = {cluster.segment: cluster.mean for cluster in clusters}
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / max(
        sum(cluster.size for cluster in clusters), 1
    )
    return [
        means.get(segment, centroid) for segment, centroid in enumerate(centroids)
    ], reassigned_fraction
