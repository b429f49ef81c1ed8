"""Incremental maintenance of the cleaned encounters table, one batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.functions.notes import QUALITY_COLUMN, SCORE_COLUMNS, TURNAROUND_COLUMN
from notegauge.operators import histograms
from notegauge.operators.joins import null_safe_join, lookup
from notegauge.quality import cleaning
from notegauge.sources import files, schemas
from notegauge.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from notegauge.sources.scratch import (
    intermediates_discarded,
    is_broadcastable,
    materialize,
)
from notegauge.sources.tables import TableFolder, run_concurrently


class CleanedEncounterStore:
    """Incremental store that matches ``cleaning.clean`` over all distinct rows ingested so far.

    Scores are stored with their nulls and imputed in ``read``, so a changed median rewrites no
    visits. Each batch rewrites the quality histograms of its own providers and updates two
    aggregate histograms whose size is bounded by the score range: overall quality, and turnaround
    per specialty. Existing visits are read only from the buckets the batch touches, unless a
    provider has changed specialty.

    A version is committed once its totals are written. If a batch is interrupted, reads still
    return the previous version, and reapplying the batch completes it. Batches must be applied
    one at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.visits = KeyedTable(
            spark, files.join_path(path, "visits"), cleaning.VISIT_KEY, buckets
        )
        self.qualities = KeyedTable(
            spark, files.join_path(path, "qualities"), ["provider_id"], buckets
        )
        self.profiles = KeyedTable(
            spark, files.join_path(path, "profiles"), ["provider_id"]
        )

    def apply(self, batch: DataFrame, providers: DataFrame) -> bool:
        """Upsert a batch of encounters. Return False if no new version was needed."""
        previous_version = self._version()
        version = previous_version + 1
        changes = self.visits.upsert(
            version, self._improvements(batch, previous_version)
        )
        if previous_version >= 0 and changes.isEmpty():
            return False

        specialties = providers.select("provider_id", "specialty")
        with intermediates_discarded(self.spark):
            reassigned = self._moved_providers(specialties, previous_version)
            tasks = {
                QUALITY_COLUMN: lambda: self._update_qualities(
                    version, changes, specialties, reassigned
                ),
                TURNAROUND_COLUMN: lambda: self._update_turnarounds(
                    version, changes, specialties, reassigned
                ),
            }
            run_concurrently(self.spark, tasks)
        files.mark_finished(self.spark, self._totals(version).path)
        return True

    def read(self) -> DataFrame:
        """Return the cleaned encounters; ``quality_filled`` and ``tat_filled`` flag imputed scores."""
        version = self._version()
        if version < 0:
            raise FileNotFoundError(f"No delivery has been applied to {self.path} yet.")
        visits = self.visits.read(up_to=version).select(
            *schemas.COLUMNS["encounters"],
            F.col(QUALITY_COLUMN).isNull().alias("quality_filled"),
            F.col(TURNAROUND_COLUMN).isNull().alias("tat_filled"),
        )
        totals = self._totals(version)
        profiles = self.profiles.read(up_to=version)
        quality_fill = histograms.median_or_overall(totals[QUALITY_COLUMN]).alias(
            f"{QUALITY_COLUMN}_fill"
        )
        fill_values = profiles.select("provider_id", "specialty", quality_fill)
        fill_values = cleaning.with_turnaround_fill(
            fill_values, totals[TURNAROUND_COLUMN], skewed_like=profiles
        )
        return cleaning.impute_scores(visits, materialize(fill_values))

    def compact(self) -> None:
        """Compact the stored versions into snapshots to keep reads fast."""
        for table in (self.visits, self.qualities, self.profiles):
            table.compact(self._version())

    def _moved_providers(
        self, specialties: DataFrame, version: int
    ) -> DataFrame | None:
        """Return the profiles whose specialty changed, with the old value in ``former``, or None."""
        if version < 0:
            return None
        profiles = self.profiles.read(up_to=version).withColumnRenamed(
            "specialty", "former"
        )
        joined = profiles.join(specialties, "provider_id", "left")
        reassigned = joined.where("former IS DISTINCT FROM specialty")
        return None if reassigned.isEmpty() else materialize(reassigned)

    def _update_qualities(
        self,
        version: int,
        changes: DataFrame,
        specialties: DataFrame,
        reassigned: DataFrame | None,
    ) -> None:
        """Upsert the affected providers' histograms and profiles, and update the overall histogram."""
        entries = _histogram_deltas(changes, QUALITY_COLUMN)
        existing = self._stored_qualities(changes, version - 1)
        if existing is not None:
            entries = entries.union(existing.drop("median"))
        merged = histograms.merge_histograms(entries, "provider_id").where(
            F.col("rows") > 0
        )
        updated = self.qualities.upsert(
            version, histograms.with_median(merged, "provider_id")
        )
        deltas = (
            updated
            if existing is None
            else updated.union(histograms.negate_counts(existing))
        )
        self._add_to_total(
            version, QUALITY_COLUMN, histograms.impute_with_median(deltas)
        )

        medians = updated.select("provider_id", "median").distinct()
        if reassigned is not None:
            unchanged_medians = null_safe_join(
                reassigned.select(*medians.columns), updated, ["provider_id"], "anti"
            )
            medians = medians.union(unchanged_medians)
        self.profiles.upsert(version, medians.join(specialties, "provider_id", "left"))

    def _stored_qualities(self, changes: DataFrame, version: int) -> DataFrame | None:
        """Return the stored histograms of the providers in ``changes``, or None for an empty store.

        The result is materialized so that the stored versions are merged only once.
        """
        if version < 0:
            return None
        provider_ids = materialize(changes.select("provider_id").distinct())
        return materialize(self.qualities.read(keys=provider_ids, up_to=version))

    def _update_turnarounds(
        self,
        version: int,
        changes: DataFrame,
        specialties: DataFrame,
        reassigned: DataFrame | None,
    ) -> None:
        """Apply the changes to the per-specialty histograms and move reassigned providers' counts."""
        entries = _histogram_deltas(changes, TURNAROUND_COLUMN)
        if not is_broadcastable(specialties):
            # Pre-aggregate before the shuffle join to limit skew from high-volume providers.
            entries = histograms.merge_histograms(entries, "provider_id")
        entries = entries.join(specialties, "provider_id", "left")
        entries = entries.select("specialty", "value", "rows")
        if reassigned is not None:
            visits = lookup(
                self.visits.read(up_to=version - 1), reassigned, "provider_id", "inner"
            )
            moved_counts = materialize(
                histograms.build_histogram(
                    visits, TURNAROUND_COLUMN, "specialty", "former"
                )
            )
            retractions = histograms.negate_counts(moved_counts.drop("specialty"))
            entries = entries.union(moved_counts.drop("former")).union(retractions)
        self._add_to_total(version, TURNAROUND_COLUMN, entries, "specialty")

    def _add_to_total(
        self, version: int, score_column: str, entries: DataFrame, *group_by: str
    ) -> None:
        if version > 0:
            entries = entries.unionByName(self._totals(version - 1)[score_column])
        self._totals(version).write(
            score_column,
            histograms.merge_histograms(entries, *group_by).where("rows > 0"),
        )

    def _improvements(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the visits to upsert: new ones, and those with a lower id than the stored row.

        The ``replaces`` column holds the superseded row's id and scores. A visit's stored id can
        only decrease, so the lowest across all versions is the current one. A single aggregation
        therefore finds both the best incoming row and the stored row, because structs are ordered
        by their first field, encounter_id.
        """
        key_columns = cleaning.VISIT_KEY
        batch = cleaning.with_visit_day(cleaning.normalize_encounters(batch))
        existing = self.visits.scan(batch, version) if version >= 0 else batch.limit(0)
        value_columns = [
            name for name in schemas.COLUMNS["encounters"] if name not in key_columns
        ]
        combined = batch.select(
            *key_columns, F.struct(*value_columns).alias("arrival")
        ).unionByName(
            existing.select(
                *key_columns, F.struct("encounter_id", *SCORE_COLUMNS).alias("replaces")
            ),
            allowMissingColumns=True,
        )
        candidates = combined.groupBy(*key_columns).agg(
            *[F.min(name).alias(name) for name in ("arrival", "replaces")]
        )
        is_new = F.col("arrival").isNotNull() & F.col("replaces").isNull()
        has_lower_id = F.col("arrival.encounter_id") < F.col("replaces.encounter_id")
        return candidates.where(is_new | has_lower_id).select(
            *key_columns, "arrival.*", "replaces"
        )

    def _version(self) -> int:
        folders = files.list_finished_folders(
            self.spark, files.join_path(self.path, "totals", "*")
        )
        return max((int(folder.rpartition("/")[2]) for folder in folders), default=-1)

    def _totals(self, version: int) -> TableFolder:
        return TableFolder(
            self.spark, files.join_path(self.path, "totals", f"{version:010d}")
        )


def _histogram_deltas(changes: DataFrame, score_column: str) -> DataFrame:
    """Return per-provider histogram deltas: positive for upserted visits, negative for replaced."""
    added = (F.col(score_column), F.lit(1))
    removed = (
        F.col("replaces")[score_column],
        F.when(F.col("replaces").isNotNull(), -1),
    )
    stacked = changes.select(
        "provider_id", F.stack(F.lit(2), *added, *removed).alias(score_column, "sign")
    )
    entries = histograms.to_entries(
        stacked.dropna(subset="sign"), score_column, "provider_id", "sign"
    )
    return entries.withColumn("rows", F.col("rows") * F.col("sign")).drop("sign")
