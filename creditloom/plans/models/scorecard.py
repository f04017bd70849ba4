"""Linear scorecards: an intercept, a weight per numeric feature and points per category.

MLlib fits the weights. The scorecard is saved as a small JSON file that a risk officer can read, and it
scores loans with a plain column expression.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.plans.models.features import Features
from creditloom.runtime.files import FileSystem

log = logging.getLogger(__name__)

_CLIP_STDDEVS = 4
# MLlib returns an infinite intercept if the training set has only one class, and JSON cannot represent infinity.
_LARGEST_BASE = 1e9
_MISSING_CODE = ""


@dataclass(frozen=True)
class Measure:
    """A numeric feature's ``weight`` and preprocessing: impute nulls with ``fill``, then clip to ``low`` and ``high``."""

    fill: float
    low: float
    high: float
    weight: float = 0.0

    @classmethod
    def around(cls, mean: float | None, stddev: float | None) -> "Measure":
        mean = mean or 0.0
        clip_margin = _CLIP_STDDEVS * (stddev or 0.0)
        return cls(mean, mean - clip_margin, mean + clip_margin)

    def prepared(self, column: str) -> Column:
        return F.expr(
            f"least(greatest(coalesce({column}, {self.fill!r}D), {self.low!r}D), {self.high!r}D)"
        )


@dataclass(frozen=True)
class Scorecard:
    """A linear model with ``measures`` and ``points`` keyed by column name. Unlisted categories contribute 0."""

    base: float = 0.0
    measures: Mapping[str, Measure] = field(default_factory=dict)
    points: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Features,
        build_estimator: Callable[[int], Estimator],
    ) -> "Scorecard":
        """Fit preprocessing and weights on the training set only. If it is empty, every score is 0.

        ``build_estimator`` takes the number of training rows and returns a linear MLlib estimator.
        """
        train_size, means, stddevs, distinct_codes = train_df.agg(
            F.count("*"),
            F.array(*map(F.avg, features.number_columns)),
            F.array(*map(F.stddev_pop, features.number_columns)),
            # Safe to collect: the catalog bounds the cardinality of these columns.
            F.array(
                *(
                    F.sort_array(F.collect_set(column))
                    for column in features.code_columns
                )
            ),
        ).first()
        if not train_size:
            return cls()
        measures = dict(
            zip(
                features.number_columns,
                map(Measure.around, means, stddevs),
                strict=True,
            )
        )
        categories = [
            (column, code)
            for column, codes in zip(features.code_columns, distinct_codes, strict=True)
            for code in codes
        ]
        model = build_estimator(train_size).fit(
            _with_feature_vectors(train_df, measures, categories)
        )

        weights = dict(
            zip(
                [*measures, *categories],
                model.coefficients.toArray().tolist(),
                strict=True,
            )
        )
        points: dict[str, dict[str, float]] = {}
        for column, code in filter(weights.get, categories):
            points.setdefault(column, {})[code] = weights[column, code]
        return cls(
            max(-_LARGEST_BASE, min(model.intercept, _LARGEST_BASE)),
            {
                name: replace(measure, weight=weights[name])
                for name, measure in measures.items()
                if weights[name]
            },
            points,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scorecard":
        payload = json.loads(
            FileSystem(spark, model_dir).read_text(f"{model_dir}/scorecard.json")
        )
        measures = {
            name: Measure(**entry) for name, entry in payload["measures"].items()
        }
        return cls(payload["base"], measures, payload["points"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        _write_json(spark, f"{model_dir}/scorecard.json", asdict(self))

    def score(self) -> Column:
        """Return the linear score as an expression over the feature columns."""
        terms = [
            measure.weight * measure.prepared(name)
            for name, measure in self.measures.items()
        ]
        for column, points in self.points.items():
            points_by_code = F.map_from_arrays(
                F.lit(list(points)), F.lit(list(points.values()))
            )
            terms.append(zero_if_null(F.try_element_at(points_by_code, column)))
        return sum(terms, F.lit(self.base))


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the test figures and keep them beside the model as ``quality.json``."""
    log.info("test quality of %s: %s", model_dir, metrics)
    _write_json(spark, f"{model_dir}/quality.json", metrics)


def _with_feature_vectors(
    df: DataFrame,
    measures: Mapping[str, Measure],
    categories: Sequence[tuple[str, str]],
) -> DataFrame:
    """Add a ``features`` vector: preprocessed numeric features, then a sparse one-hot encoding of (column, code) pairs."""
    df = df.withColumns(
        {name: measure.prepared(name) for name, measure in measures.items()}
    )
    input_columns = list(measures)
    if categories:
        tokens = [
            F.coalesce(F.concat(F.lit(f"{column}="), column), F.lit(_MISSING_CODE))
            for column in dict(categories)
        ]
        vocabulary = [f"{column}={code}" for column, code in categories]
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "indicators"
        )
        df = encoder.transform(df.withColumn("tokens", F.array(*tokens)))
        input_columns.append("indicators")
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(df)


def _write_json(spark: SparkSession, path: str, payload: Mapping) -> None:
    FileSystem(spark, path).write_text(
        path, json.dumps(payload, indent=2, ensure_ascii=False), replace=True
    )
