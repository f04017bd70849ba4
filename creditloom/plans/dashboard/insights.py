"""Generate dashboard insights from the single-row DataFrame that holds the five answers as arrays."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ROWS_MESSAGE = "Los préstamos disponibles no alcanzan para responder esta pregunta."


class _Extremum(NamedTuple):
    """Selects the first item in a section's array with the ``max`` or ``min`` of the field named by ``value``."""

    section: str
    label: str
    extreme: str
    value: str

    def item(self) -> Column:
        values = f"{self.section}.{self.value}"
        return F.expr(
            f"get({self.section}, int(array_position({values}, array_{self.extreme}({values}))) - 1)"
        )


_EXTREMA = {
    "leading_profile": _Extremum("q2", "state", "max", "avg_funded"),
    "worst_purpose": _Extremum("q3", "purpose", "max", "delinquency_rate"),
    "best_purpose": _Extremum("q3", "purpose", "min", "chargeoff_rate"),
    "peak_bucket": _Extremum("q4", "bucket", "max", "delinquency_rate"),
    "base_bucket": _Extremum("q4", "bucket", "min", "delinquency_rate"),
    "worst_state": _Extremum("q5", "state", "max", "default_rate"),
    "best_state": _Extremum("q5", "state", "min", "default_rate"),
}

# Change from the first to the last year: relative for amount and rate, absolute for the high-risk share.
_CHANGE_EXPRESSIONS = {
    "funded_change": "try_divide(last_year.avg_funded - first_year.avg_funded, first_year.avg_funded)",
    "rate_change": "try_divide(last_year.avg_rate - first_year.avg_rate, first_year.avg_rate)",
    "risk_change": "last_year.high_risk_share - first_year.high_risk_share",
}


def facts(answers: DataFrame) -> DataFrame:
    """Return the metrics cited in the insights as rows of ``fact``, ``label`` and ``value``."""
    year_range_expr = "concat(string(first_year.year), '-', string(last_year.year))"
    fact_specs = [(name, year_range_expr, name) for name in _CHANGE_EXPRESSIONS]
    fact_specs += [
        (name, f"{name}.{extremum.label}", f"{name}.{extremum.value}")
        for name, extremum in _EXTREMA.items()
    ]
    rows = [
        F.expr(f"struct('{name}' AS fact, {label} AS label, {value} AS value)")
        for name, label, value in fact_specs
    ]
    return (
        _with_findings(answers)
        .select(F.inline(F.array(*rows)))
        .filter(F.col("label").isNotNull())
    )


def with_insights(answers: DataFrame) -> DataFrame:
    """Add an ``insights`` struct with a Spanish sentence per section, or a fallback if the section has too few rows."""
    sentences = {
        "q1": _format_sentence(
            "Entre %d y %d el préstamo medio fue de USD %,.0f a USD %,.0f (%s), la tasa media se movió %s"
            " y el peso de los grados D-G, %+.1f puntos.",
            "first_year.year",
            "last_year.year",
            "first_year.avg_funded",
            "last_year.avg_funded",
            _format_signed_percent("funded_change"),
            _format_signed_percent("rate_change"),
            _percent("risk_change"),
        ),
        "q2": _format_sentence(
            "Entre los buenos pagadores, el mayor préstamo medio (USD %,.0f) es el del perfil de %s con ingresos %s,"
            " antigüedad laboral «%s», vivienda «%s» y grado %s; su índice de pago es %.2f.",
            "leading_profile.avg_funded",
            "leading_profile.state",
            "leading_profile.income_bracket",
            "leading_profile.emp_length",
            "leading_profile.home",
            "leading_profile.grade",
            "leading_profile.perf_index",
        ),
        "q3": _format_sentence(
            "El propósito con más mora es «%s» (%.1f%%) y el de menos castigos, «%s» (%.1f%%).",
            "worst_purpose.purpose",
            _percent("worst_purpose.delinquency_rate"),
            "best_purpose.purpose",
            _percent("best_purpose.chargeoff_rate"),
        ),
        "q4": _format_sentence(
            "Según la deuda sobre ingresos, la mora va del %.1f%% (tramo %s) al %.1f%% (tramo %s),"
            " donde el saldo rotativo medio es de USD %,.0f.",
            _percent("base_bucket.delinquency_rate"),
            "base_bucket.bucket",
            _percent("peak_bucket.delinquency_rate"),
            "peak_bucket.bucket",
            1000 * F.col("peak_bucket.avg_revol_bal"),
        ),
        "q5": _format_sentence(
            "De los estados destacados, %s tiene la menor mora (%.1f%%, con una recuperación del %.1f%%)"
            " y %s, la mayor (%.1f%%).",
            "best_state.state",
            _percent("best_state.default_rate"),
            _percent("best_state.recovery_rate"),
            "worst_state.state",
            _percent("worst_state.default_rate"),
        ),
    }
    insights_struct = F.struct(
        *(sentence.alias(section) for section, sentence in sentences.items())
    )
    return _with_findings(answers).select(
        *answers.columns, insights_struct.alias("insights")
    )


def _with_findings(answers: DataFrame) -> DataFrame:
    """Add a column per extremum and change metric, null if its item is missing. Changes require at least two years."""
    has_trend = F.size("q1") >= 2
    boundary_years = {
        "first_year": F.get("q1", 0),
        "last_year": F.try_element_at("q1", F.lit(-1)),
    }
    return (
        answers.withColumns(
            {name: extremum.item() for name, extremum in _EXTREMA.items()}
        )
        .withColumns(
            {name: F.when(has_trend, item) for name, item in boundary_years.items()}
        )
        .withColumns(
            {
                name: F.expr(change_expr)
                for name, change_expr in _CHANGE_EXPRESSIONS.items()
            }
        )
    )


def _percent(column: str) -> Column:
    return 100 * F.col(column)


def _format_signed_percent(column: str) -> Column:
    return F.when(
        F.isnotnull(column), F.format_string("%+.1f%%", _percent(column))
    ).otherwise("n/d")


def _format_sentence(template: str, *values: Column | str) -> Column:
    return F.when(F.isnotnull(values[0]), F.format_string(template, *values)).otherwise(
        NO_ROWS_MESSAGE
    )
