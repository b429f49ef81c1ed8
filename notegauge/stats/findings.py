"""Run the four standard analyses and build the two report tables from their results."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import labels
from notegauge.stats import experience, outliers, trends, ttests


class _Titles(NamedTuple):
    test: str
    analysis: str
    method: str


_TELEHEALTH, _TURNAROUND, _TREND, _EXPERIENCE = range(1, 5)
_TITLES = {
    _TELEHEALTH: _Titles(
        "Telehealth vs In-Person Quality",
        "Telehealth vs In-Person Quality",
        "Two-sample t-test",
    ),
    _TURNAROUND: _Titles(
        "TAT Anomaly Detection", "TAT Anomaly Detection", "Z-score (threshold=2 SD)"
    ),
    _TREND: _Titles(
        "Quality Trend Regression", "Quality Trend Over Time", "Linear regression"
    ),
    _EXPERIENCE: _Titles(
        "Scribe Experience vs Quality",
        "Scribe Experience vs Quality",
        "Pearson correlation",
    ),
}


def run_analyses(
    cleaned_encounters: DataFrame,
    monthly_means: DataFrame,
    providers: DataFrame,
    activity: DataFrame,
    scribes: DataFrame,
) -> DataFrame:
    """Return a numbered row per analysis: statistic, effect, p-value, significance, interpretation.

    ``monthly_means`` holds the ``avg_quality`` of the cleaned encounters for each ``month``.
    """
    overall_rate = outliers.rates(cleaned_encounters, providers).where(
        F.col("scope") == "overall"
    )
    results = [
        ttests.overall(cleaned_encounters).select(
            *_metric_columns(_TELEHEALTH, "t_statistic", "cohens_d"),
            *_verdict_columns(
                "The %s difference in quality between telehealth and in-person notes (d = %.4f)",
                "effect_size",
                "cohens_d",
            ),
        ),
        overall_rate.select(
            *_metric_columns(_TURNAROUND, "anomaly_rate_pct", "anomaly_rate_pct"),
            F.format_string(
                "%d of %d notes (%.1f%%) lie over two deviations from their provider's turnaround.",
                "zscore_anomalies",
                "total_analyzed",
                "anomaly_rate_pct",
            ).alias("interpretation"),
            F.col("zscore_anomalies").alias("flagged_encounters"),
        ),
        trends.fit_quality_trend(monthly_means).select(
            *_metric_columns(_TREND, "slope", "slope"),
            *_verdict_columns(
                "The %s trend in quality of %.6f a month", "direction", "slope"
            ),
            "r_squared",
        ),
        experience.correlation(activity, scribes).select(
            *_metric_columns(_EXPERIENCE, "pearson_r", "pearson_r"),
            *_verdict_columns(
                "The %s %s link between scribe experience and quality (r = %.4f)",
                "strength",
                "direction",
                "pearson_r",
            ),
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    fallback_message = F.lit("The data is too sparse or uniform for this test.")
    return combined.withColumn(
        "interpretation", F.nvl2("statistic", "interpretation", fallback_message)
    )


def build_summary(results: DataFrame) -> DataFrame:
    """Return each test's key metric, p-value, significance and interpretation.

    The turnaround analysis has no p-value, so its interpretation is null.
    """
    return results.select(
        _title("test"),
        F.col("statistic").alias("key_metric"),
        "p_value",
        "significant",
        F.when(F.col("number") != _TURNAROUND, F.col("interpretation")).alias(
            "interpretation"
        ),
    )


def build_sheet(results: DataFrame) -> DataFrame:
    """Build the management sheet of methods and effects, labeling significant results ``good``."""
    return results.select(
        F.col("number").alias("sheet_row"),
        _title("analysis"),
        _title("method"),
        F.col("effect").alias("key_metric"),
        "p_value",
        "outcome",
        "flagged_encounters",
        "r_squared",
        F.when(F.col("significant"), "good").alias("significance_band"),
        "interpretation",
    )


def _title(field: str) -> Column:
    titles_by_number = {
        number: getattr(titles, field) for number, titles in _TITLES.items()
    }
    return labels.map_by_value("number", titles_by_number).alias(field)


def _metric_columns(number: int, statistic_col: str, effect_col: str) -> list[Column]:
    columns = {
        "number": F.lit(number),
        "statistic": F.col(statistic_col),
        "effect": F.col(effect_col),
    }
    return [column.alias(name) for name, column in columns.items()]


def _verdict_columns(
    subject_template: str, outcome_col: str, *detail_cols: str
) -> list[Column | str]:
    verb = F.when(F.col("significant"), "is").otherwise("is not")
    template = f"{subject_template} %s significant (p = %.4f)."
    interpretation = F.format_string(
        template, outcome_col, *detail_cols, verb, "p_value"
    ).alias("interpretation")
    return [
        "p_value",
        "significant",
        F.col(outcome_col).alias("outcome"),
        interpretation,
    ]
