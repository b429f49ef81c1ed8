"""Statistical queries over a folder of tables. Encounters are read without cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.kpis import monthly
from notegauge.sources.tables import TableFolder
from notegauge.stats import experience, outliers, sketches, trends, ttests


def telehealth_quality_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether note quality differs between telehealth and in-person encounters.

    Uses Welch's two-sided t-test at the 5% level, with Cohen's d as the effect size.
    """
    return ttests.overall(TableFolder(spark, data_dir)["encounters"])


def specialty_telehealth_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telehealth t-test within each specialty to control for specialty mix.

    The p-values are not corrected for multiple comparisons.
    """
    tables = TableFolder(spark, data_dir)
    return ttests.ttest_by_specialty(tables["encounters"], tables["providers"])


def turnaround_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes whose turnaround is an outlier for their provider, by z-score or IQR fence.

    The z-score rule flags values more than two standard deviations from the mean on either side.
    The upper fence is Q3 + 1.5 * IQR; there is no lower fence.
    """
    tables = TableFolder(spark, data_dir)
    return outliers.find_outlier_notes(tables["encounters"], tables["providers"])


def extreme_turnaround_outliers(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top ``count`` turnaround anomalies by absolute z-score, for follow-up."""
    return outliers.top_anomalies(turnaround_outliers(spark, data_dir), count)


def turnaround_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround anomaly rate, overall and for each specialty with a z-score anomaly."""
    tables = TableFolder(spark, data_dir)
    return outliers.rates(tables["encounters"], tables["providers"])


def clipped_turnaround_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-robust turnaround baseline per provider using sigma clipping.

    Notes more than three standard deviations from the mean are dropped iteratively until none
    remain. ``rounds`` is the number of iterations that dropped at least one note.
    """
    tables = TableFolder(spark, data_dir)
    return outliers.sigma_clipped_baselines(tables["encounters"], tables["providers"])


def quality_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly mean quality and report its direction.

    Months are weighted equally and indexed consecutively, so a missing month leaves no gap.
    """
    return trends.fit_quality_trend(
        monthly.compute_means(TableFolder(spark, data_dir)["encounters"])
    )


def provider_quality_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality trend per provider to identify those with declining note quality.

    Requires three months of data per provider. ``declining`` marks a significantly negative slope.
    """
    tables = TableFolder(spark, data_dir)
    return trends.fit_provider_trends(tables["encounters"], tables["providers"])


def scribe_experience_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether scribe experience correlates with note quality.

    Computes Pearson's r between months of experience and mean score, with one point per scribe.
    """
    tables = TableFolder(spark, data_dir)
    return experience.correlation(tables["scribe_activity"], tables["scribes"])


def experience_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression line of scribe quality on experience, with endpoints for plotting."""
    tables = TableFolder(spark, data_dir)
    return experience.trend_line(tables["scribe_activity"], tables["scribes"])


def approx_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``patient_sketches`` and use it to estimate distinct patients by specialty and month.

    The HyperLogLog sketches have about 1% error and can be rolled up without rescanning encounters.
    """
    tables = TableFolder(spark, data_dir)
    patient_sketches = sketches.build_patient_sketches(
        tables["encounters"], tables["providers"]
    )
    stored_sketches = TableFolder.for_output(spark, output_dir).write(
        "patient_sketches", patient_sketches
    )
    return sketches.unique_patients(stored_sketches)


def approx_turnaround_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnaround quartiles per provider, per specialty and overall, in one pass.

    Results are exact for groups of up to 1,000 notes. Larger groups have a rank error well under 1%
    and, because KLL sketches are randomized, may vary by that much between runs.
    """
    tables = TableFolder(spark, data_dir)
    return sketches.estimate_turnaround_quartiles(
        tables["encounters"], tables["providers"]
    )
