"""Shared entry point for all jobs and queries that read cleaned encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.quality import cleaning
from notegauge.sources import files
from notegauge.sources.tables import TableFolder

CLEANED_TABLE = "cleaned_encounters"


class CleanedTables(TableFolder):
    """A folder of documentation tables that also provides cleaned encounters.

    If ``cleaned_dir`` is given, encounters are read from the cleaning job's output there. Otherwise
    they are cleaned on demand, running only the steps each method needs. Every result includes the
    ID columns, the date and any requested ``columns``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir)
        self._saved = (
            _read_cleaned_encounters(TableFolder(spark, cleaned_dir))
            if cleaned_dir
            else None
        )

    def visits(self, *columns: str) -> DataFrame:
        """Return deduplicated encounters for counting, without computing medians for imputation."""
        if self._saved is not None:
            return self._saved
        return cleaning.select_deduplicated_visits(
            cleaning.normalize_encounters(self["encounters"]), *columns
        )

    def visits_with_quality(self) -> DataFrame:
        """Return deduplicated encounters with missing quality scores imputed."""
        if self._saved is not None:
            return self._saved
        return cleaning.clean_quality(self["encounters"])

    def visits_with_scores(self, *columns: str, specialty: bool = False) -> DataFrame:
        """Return deduplicated encounters with missing quality scores and turnaround times imputed.

        Cleaning already looks up each specialty. Set ``specialty`` to keep that column, so a later
        ``with_specialty`` call can skip its join.
        """
        if self._saved is not None:
            return self._saved
        encounters_df = self["encounters"]
        providers_df = self["providers"]
        return cleaning.clean_scores(
            encounters_df, providers_df, *columns, specialty=specialty
        )


def _read_cleaned_encounters(output: TableFolder) -> DataFrame:
    """Read the cleaning job's table, rejecting partial writes that would silently omit rows."""
    path = output.find(CLEANED_TABLE)
    if path is None or not files.list_finished_folders(output.spark, path):
        raise FileNotFoundError(
            f"No finished output of the cleaning job in {output.path}."
        )
    return output[CLEANED_TABLE]
