"""Dashboard chart series, computed from a single row that holds the five query results as arrays."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Chart(NamedTuple):
    """A section's chart definition: the label field and, for each series, a SQL expression over ``item``."""

    section: str
    label: str
    series: dict[str, str]


# Rates are plotted in percent. In the two bubble charts, r is the radius in pixels.
CHARTS = (
    Chart(
        "q1",
        "year",
        {
            "avg_funded": "item.avg_funded",
            "avg_rate": "item.avg_rate",
            "risk_pct": "100 * item.high_risk_share",
        },
    ),
    Chart(
        "q2",
        "state",
        {
            "x": "item.avg_funded",
            "y": "100 * item.perf_index",
            "r": "least(greatest(2.5 * sqrt(item.loans), 6), 24)",
        },
    ),
    Chart(
        "q3",
        "purpose",
        {
            "delinquency_pct": "100 * item.delinquency_rate",
            "chargeoff_pct": "100 * item.chargeoff_rate",
        },
    ),
    Chart(
        "q4",
        "bucket",
        {
            "avg_open_acc": "item.avg_open_acc",
            "avg_revol_bal": "item.avg_revol_bal",
            "delinquency_pct": "100 * item.delinquency_rate",
        },
    ),
    Chart(
        "q5",
        "state",
        {
            "x": "item.funded_millions",
            "y": "100 * item.recovery_rate",
            "r": "greatest(400 * item.default_rate, 6)",
        },
    ),
)


def chart_series(answers: DataFrame) -> DataFrame:
    """Return one row per chart, item and series: ``chart``, ``position``, ``series``, ``label`` and ``value``."""
    items = answers.select(F.inline(F.concat(*map(_chart_items, CHARTS))))
    points = items.select(
        "chart", "position", "label", F.explode("values").alias("series", "value")
    )
    return points.select("chart", "position", "series", "label", "value")


def _chart_items(chart: Chart) -> Column:
    map_entries = ", ".join(f"'{name}', {expr}" for name, expr in chart.series.items())
    return F.expr(f"""transform({chart.section}, (item, index) -> struct(
            '{chart.section}' AS chart,
            index + 1 AS position,
            string(item.{chart.label}) AS label,
            map({map_entries}) AS values
        ))""")
