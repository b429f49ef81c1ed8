"""Welch's t-test of note quality between telehealth and in-person encounters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, labels, notes, significance
from notegauge.operators.dimensions import totals_by_specialty, filter_known_specialty

# Cohen's thresholds: the exclusive upper bound on |d| for each effect size.
EFFECT_SIZE_THRESHOLDS = {"negligible": 0.2, "small": 0.5, "medium": 0.8}

_ARMS = {"telehealth": notes.TELEHEALTH, "in_person": notes.IN_PERSON}

# Sums lose precision above 2**53. A sum of squared deviations below this fraction of the sum of
# squares is treated as rounding error.
_NOISE_TOLERANCE = 1e-13


def overall(encounters: DataFrame) -> DataFrame:
    """Return one row with each arm's size, mean and standard deviation, the t-test and Cohen's d."""
    aggregates = (expr.alias(name) for name, expr in _sufficient_statistics().items())
    return _welch_ttest(_filter_scored_arms(encounters).agg(*aggregates))


def ttest_by_specialty(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Run the t-test per specialty, omitting those with too few scores or no variance."""
    specialty_providers = filter_known_specialty(providers)
    results = _welch_ttest(
        totals_by_specialty(
            _filter_scored_arms(encounters),
            specialty_providers,
            **_sufficient_statistics(),
        ),
        "specialty",
    )
    descriptive_cols = [f"{stat}_{arm}" for stat in ("mean", "std") for arm in _ARMS]
    return results.where(F.col("t_statistic").isNotNull()).drop(*descriptive_cols)


def _filter_scored_arms(encounters: DataFrame) -> DataFrame:
    is_in_arm = F.col("encounter_type").isin(*_ARMS.values())
    return encounters.where(is_in_arm & F.col(notes.QUALITY_COLUMN).isNotNull())


def _sufficient_statistics() -> dict[str, Column]:
    """Return each arm's count, sum and sum of squares, using fixed-point scores for exact sums."""
    aggregates = {}
    for arm, encounter_type in _ARMS.items():
        score = F.when(
            F.col("encounter_type") == encounter_type,
            exact.to_fixed_point(notes.QUALITY_COLUMN),
        )
        aggregates[f"n_{arm}"] = F.count(score)
        aggregates[f"sum_{arm}"] = F.sum(score)
        aggregates[f"squares_{arm}"] = F.sum(score * score)
    return aggregates


def _welch_ttest(sums: DataFrame, *group_cols: str) -> DataFrame:
    moments, descriptive_cols = {}, []
    for arm in _ARMS:
        n, total, sum_squares = (
            F.col(f"{stat}_{arm}") for stat in ("n", "sum", "squares")
        )
        mean = F.try_divide(total, n)
        sum_squared_deviations = sum_squares - total * mean
        moments[f"mean_{arm}"] = mean
        has_variance = (sum_squared_deviations > sum_squares * _NOISE_TOLERANCE).cast(
            "int"
        )
        moments[f"var_{arm}"] = F.try_divide(
            sum_squared_deviations * has_variance, n - 1
        )
        descriptive_cols += [
            F.col(f"n_{arm}"),
            exact.from_fixed_point(f"mean_{arm}", 4).alias(f"mean_{arm}"),
            exact.from_fixed_point(F.sqrt(f"var_{arm}"), 4).alias(f"std_{arm}"),
        ]

    (n1, n2), (mean1, mean2), (var1, var2) = map(_arm_columns, ("n", "mean", "var"))
    sq_stderr1 = F.try_divide(var1, n1)
    sq_stderr2 = F.try_divide(var2, n2)
    t_stat = F.try_divide(mean1 - mean2, F.sqrt(sq_stderr1 + sq_stderr2))
    degrees_of_freedom = F.try_divide(
        (sq_stderr1 + sq_stderr2) ** 2,
        F.try_divide(sq_stderr1**2, n1 - 1) + F.try_divide(sq_stderr2**2, n2 - 1),
    )
    cohens_d = F.when(var1 + var2 == 0, 0.0).otherwise(
        (mean1 - mean2) / F.sqrt((var1 + var2) / 2)
    )
    test_stats = sums.withColumns(moments).withColumns(
        {"t": t_stat, "freedom": degrees_of_freedom, "d": cohens_d}
    )

    effect_size_cases = [
        (F.abs("d") < threshold, size)
        for size, threshold in EFFECT_SIZE_THRESHOLDS.items()
    ]
    return test_stats.withColumn("p", significance.t_p_value("t", "freedom")).select(
        *group_cols,
        *descriptive_cols,
        F.round("t", 4).alias("t_statistic"),
        F.round("p", 4).alias("p_value"),
        F.round("d", 4).alias("cohens_d"),
        labels.case_when([*effect_size_cases, (F.col("d").isNotNull(), "large")]).alias(
            "effect_size"
        ),
        significance.is_significant("p").alias("significant"),
    )


def _arm_columns(figure: str) -> list[Column]:
    return [F.col(f"{figure}_{arm}") for arm in _ARMS]
