"""Sample a corpus to target shares by iterative proportional fitting, entirely in the JVM.

Documents are aggregated into cells, one per combination of margin values. The per-cell sampling
rates are raked until the sampled tokens match every marginal target, and each document is then
sampled at its cell's rate.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.llm.tasks import materialize_and_free_shuffle, deterministic_uniform
from notegauge.llm.words import WORD_PATTERN
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import is_broadcastable

Targets = Mapping[str, Mapping[object, float] | DataFrame]

_log = logging.getLogger(__name__)

_SWEEPS_PER_CHECK = 5
_NUM_PROXY_TOPICS = 8
_OTHER_LEVEL = 0


class Mixture(NamedTuple):
    """Fitted per-cell sampling rates and their convergence statistics.

    ``error`` is the largest absolute difference between a target and its expected token count, as a
    fraction of the token budget.
    """

    targets: Targets
    rates: DataFrame
    error: float
    sweeps: int

    def draw(self, docs: DataFrame, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
        """Return all input rows and columns, adding or replacing ``probability`` and ``kept``.

        Documents are sampled whole, regardless of length. The random value depends only on the id
        and the seed, so duplicate rows get the same outcome, as do null-id rows in the same cell.
        Cells that had no tokens during fitting are never sampled. Empty input gives empty output.
        """
        passthrough_cols = (
            docs[f"`{name}`"] for name in docs.drop("probability", "kept").columns
        )
        keyed_df = docs.select(
            _cell_key(docs, self.targets),
            deterministic_uniform(docs[id_col], seed, "mixing").alias("ticket"),
            F.struct(*passthrough_cols).alias("row"),
        )
        probability = F.least(F.coalesce("rate", F.lit(0.0)), F.lit(1.0))
        return lookup(keyed_df, self.rates.select("cell", "rate"), "cell").select(
            "row.*",
            probability.alias("probability"),
            (F.col("ticket") < probability).alias("kept"),
        )


def sample_balanced(
    docs: DataFrame,
    keep_fraction: float = 0.5,
    exponent: float = 0.5,
    *,
    topic_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a ``doc_id, text, lang, source`` table to tempered source, language and topic shares.

    Words are counted as tokens, and null text has none. If ``topic_col`` is not set, eight
    ``assign_proxy_topic`` buckets are used instead. Every value of a margin has its own target. The
    texts are scanned twice, and shuffled only if the rates table is too large to broadcast. Returns
    ``doc_id, source, lang, topic, n_tokens`` for each row, the original row as ``document``, and
    the columns added by ``Mixture.draw``.
    """
    words = F.regexp_extract_all(
        F.coalesce(docs["text"], F.lit("")), F.lit(WORD_PATTERN), 0
    )
    tokenized_df = docs.select(F.struct("*").alias("document"), words.alias("words"))
    proxy_topic = assign_proxy_topic(F.col("words"), _NUM_PROXY_TOPICS)
    annotated_df = tokenized_df.select(
        *(f"document.{name}" for name in ("doc_id", "source", "lang")),
        (F.col("document")[topic_col] if topic_col else proxy_topic).alias("topic"),
        F.size("words").cast("long").alias("n_tokens"),
        "document",
    )
    margins = "source", "lang", "topic"
    token_counts = materialize_and_free_shuffle(
        annotated_df.groupBy(*margins).agg(F.sum("n_tokens").alias("n_tokens"))
    )
    targets = {
        margin: compute_tempered_targets(token_counts, margin, exponent)
        for margin in margins
    }
    return fit_mixture(token_counts, targets, keep_fraction).draw(annotated_df, seed)


def assign_proxy_topic(words: Column, num_topics: int) -> Column:
    """Assign a proxy topic label by bucketing the MinHash of a document's long words.

    The more long words two documents share, the more likely they are to get the same label.
    Returns null if the document has no word of at least six bytes.
    """
    hashes = F.transform(
        words, lambda word: F.when(F.octet_length(word) >= 6, F.xxhash64(word))
    )
    return F.pmod(F.array_min(hashes), F.lit(num_topics)).cast("int")


def compute_tempered_targets(
    docs: DataFrame,
    column: str,
    exponent: float,
    *,
    max_lift: float = 1.5,
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Return a target ``share`` per ``value``, proportional to its token count ** ``exponent``.

    An exponent below 1 upweights rare values, capped at ``max_lift`` times their natural share.
    Null is tempered like any other value but has no output row: it gets the remaining share.
    """
    token_counts = docs.where(docs[tokens_col] > 0).groupBy(docs[column].alias("value"))
    token_counts = materialize_and_free_shuffle(
        token_counts.agg(F.sum(tokens_col).cast("double").alias("tokens"))
    )
    natural_share = F.col("tokens") / (
        token_counts.agg(F.sum("tokens")).first()[0] or 1.0
    )
    weight = natural_share**exponent
    cap = natural_share * max_lift

    # Redistribute the excess from capped values to the others until no new value reaches its cap.
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        num_capped, capped_share, uncapped_weight = token_counts.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (1 - (capped_share or 0.0)) / uncapped_weight
        prev_num_capped = num_capped
    share = F.least(weight * scale, cap).alias("share")
    return token_counts.where("value IS NOT NULL").select("value", share)


def compute_tempered_shares(
    docs: DataFrame,
    column: str,
    exponent: float,
    *,
    max_lift: float = 1.5,
    named: int | None = None,
    tokens_col: str = "n_tokens",
) -> dict[object, float]:
    """Collect ``compute_tempered_targets`` into a dictionary for inspection or editing.

    If ``named`` is set, only that many of the largest shares are returned.
    """
    targets = compute_tempered_targets(
        docs, column, exponent, max_lift=max_lift, tokens_col=tokens_col
    )
    sorted_targets = targets.orderBy(F.desc("share"), "value")
    return dict(
        sorted_targets.collect() if named is None else sorted_targets.take(named)
    )


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    keep_fraction: float,
    *,
    tolerance: float = 1e-5,
    max_sweeps: int = 200,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit rates that sample ``keep_fraction`` of the tokens and match each margin's target shares.

    Rows may be documents or pre-aggregated totals; null or negative token counts are treated as 0.
    ``targets`` maps each column to the shares of its values, given as a mapping or as a DataFrame
    of any size with one ``value, share`` row per value. Null and unlisted values together get the
    remaining share. Sampling is without replacement, so targets may be infeasible. In that case
    fitting stops once it no longer improves, and the residual is logged and returned as ``error``.
    """
    if not targets or not 0 < keep_fraction <= 1:
        raise ValueError("Name at least one margin, and keep a fraction in (0, 1].")
    margins = [
        _build_margin(docs.sparkSession, column, shares)
        for column, shares in targets.items()
    ]
    token_sum = F.sum(F.greatest(docs[tokens_col], F.lit(0))).alias("tokens")
    cells = materialize_and_free_shuffle(
        docs.groupBy(_cell_key(docs, targets)).agg(token_sum).where("tokens > 0")
    )
    rates, error, sweeps = _rake(cells, margins, keep_fraction, tolerance, max_sweeps)
    if error > tolerance:
        _log.warning(
            "After %d sweeps a target is missed by %.3g of the budget.", sweeps, error
        )
    return Mixture(targets, rates, error, sweeps)


class _Margin(NamedTuple):
    """Target ``share`` per listed ``value`` (encoded as in the cell key), plus the remainder."""

    named: DataFrame
    rest: float


def _build_margin(
    spark: SparkSession, column: str, shares: Mapping[object, float] | DataFrame
) -> _Margin:
    if isinstance(shares, DataFrame):
        shares_df = shares.select("value", F.col("share").cast("double")).where(
            "value IS NOT NULL"
        )
    else:
        share_array = F.lit([float(share) for share in shares.values()]).cast(
            "array<double>"
        )
        shares_df = spark.range(1).select(
            F.posexplode(share_array).alias("place", "share")
        )
        shares_df = materialize_and_free_shuffle(
            shares_df.select((F.col("place") + 1).alias("value"), "share")
        )
    min_share, total_share = (
        stat or 0.0 for stat in shares_df.agg(F.min("share"), F.sum("share")).first()
    )
    if min_share < 0 or total_share > 1 + 1e-9:
        raise ValueError(
            f"The shares of {column!r} must not be negative or add up to over 1."
        )
    return _Margin(shares_df, max(0.0, 1 - total_share))


def _cell_key(docs: DataFrame, targets: Targets) -> Column:
    values = [
        (
            docs[column]
            if isinstance(shares, DataFrame)
            else _level_index(docs[column], list(shares))
        )
        for column, shares in targets.items()
    ]
    return F.struct(
        *(value.alias(f"value_{i}") for i, value in enumerate(values))
    ).alias("cell")


def _level_index(value: Column, named: list) -> Column:
    """Return the 1-based index of ``value`` in ``named``, or ``_OTHER_LEVEL`` if it is absent."""
    if not named:
        return F.lit(_OTHER_LEVEL)
    return F.coalesce(
        F.array_position(F.lit(named), value).cast("int"), F.lit(_OTHER_LEVEL)
    )


def _rake(
    cells: DataFrame,
    margins: list[_Margin],
    keep_fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float, int]:
    """Rescale the cell rates to match each margin in turn. Rates above 1 are treated as 1.

    Both cells and targets can grow with the corpus, so each step is a distributed aggregation by
    level followed by a lookup join.
    """
    budget = keep_fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("rate", F.lit(float(keep_fraction)))
    if not budget:
        return cells, 0.0, 0
    cells = _with_targets(cells, margins)
    sampled_share = F.col("tokens") * F.least("rate", F.lit(1.0)) / budget
    error, sweeps = math.inf, 0
    while sweeps < max_sweeps:
        for _ in range(_SWEEPS_PER_CHECK):
            cells = _run_raking_sweep(cells, len(margins), sampled_share)
            sweeps = sweeps + 1
        prev_error = error
        error = _compute_max_error(cells, margins, sampled_share)
        if error <= tolerance or abs(prev_error - error) < tolerance / 10:
            break
    return cells.select("cell", "tokens", "rate"), error, sweeps


def _with_targets(cells: DataFrame, margins: list[_Margin]) -> DataFrame:
    """Add each margin's level (null for unlisted values) and its target share to the cells."""
    enriched_df = cells
    for i, (shares_df, remaining_share) in enumerate(margins):
        value = F.col(f"cell.value_{i}").alias("value")
        enriched_df = lookup(
            enriched_df.select("*", value),
            shares_df,
            "value",
            skewed_like=cells.select(value),
        )
        level = F.when(F.col("share").isNotNull(), F.col("value")).alias(f"level_{i}")
        target_share = F.coalesce("share", F.lit(remaining_share)).alias(f"wanted_{i}")
        enriched_df = enriched_df.select("*", level, target_share).drop(
            "value", "share"
        )
    return materialize_and_free_shuffle(enriched_df)


def _run_raking_sweep(
    cells: DataFrame, num_margins: int, sampled_share: Column
) -> DataFrame:
    raked_df = cells
    for i in range(num_margins):
        scale = F.coalesce(
            F.try_divide(F.max(f"wanted_{i}"), F.sum(sampled_share)), F.lit(0.0)
        )
        scales_df = raked_df.groupBy(f"level_{i}").agg(scale.alias("scale"))
        scales_df = (
            scales_df
            if is_broadcastable(scales_df)
            else materialize_and_free_shuffle(scales_df)
        )
        # Cap the rate, which would otherwise diverge for values with too few tokens.
        rate = F.least(F.col("rate") * F.col("scale"), F.lit(1e12))
        raked_df = lookup(
            raked_df, scales_df, f"level_{i}", nulls_equal=True, skewed_like=cells
        )
        raked_df = raked_df.withColumn("rate", rate).drop("scale")
    return materialize_and_free_shuffle(raked_df)


def _compute_max_error(
    cells: DataFrame, margins: list[_Margin], sampled_share: Column
) -> float:
    error_dfs = []
    for i, (shares_df, remaining_share) in enumerate(margins):
        remainder_df = cells.sparkSession.range(1).select(
            F.lit(None), F.lit(remaining_share)
        )
        signed_shares = shares_df.union(remainder_df).union(
            cells.select(f"level_{i}", -sampled_share)
        )
        error_dfs.append(
            signed_shares.groupBy("value")
            .agg(F.abs(F.sum("share")).alias("gap"))
            .select("gap")
        )
    return reduce(lambda acc, df: acc.union(df), error_dfs).agg(F.max("gap")).first()[0]
