"""Experiment tracking: append-only tables of parameters, metrics and curve points."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.operators.frames import literal_frame
from tonegauge.sources import files
from tonegauge.sources.tables import parquet_scan, scan_or_empty

_ENTRIES_SCHEMA = "run_name string, entry string, entry_value double, entry_text string"


@dataclass(frozen=True)
class RunLog:
    """The experiment log of one training session. Every table is partitioned by session."""

    spark: SparkSession
    root: str
    session_id: str = field(default_factory=lambda: f"s{uuid.uuid4().hex}")

    def run_id(self, run_name: str) -> str:
        """Return a run ID that is unique across sessions."""
        return f"{self.session_id}/{run_name}"

    def artifact_folder(self, name: str) -> str:
        """Return this session's path for a non-tabular artifact, such as a saved model."""
        return files.qualify_path(
            self.spark, f"{self.root}/artifacts/{self.session_id}/{name}"
        )

    def log_runs(self, runs: Mapping[str, Mapping[str, float | str | None]]) -> None:
        """Append the parameters and metrics of named runs; strings go to ``entry_text``."""
        rows = [
            (
                (run, entry, None, value)
                if isinstance(value, str)
                else (run, entry, value, None)
            )
            for run, entries in runs.items()
            for entry, value in entries.items()
        ]
        self.log_table("entries", literal_frame(self.spark, rows, _ENTRIES_SCHEMA))

    def log_table(self, name: str, df: DataFrame) -> None:
        """Append a DataFrame of any size, such as the points of a curve."""
        timestamped_df = df.withColumn("logged_at", F.current_timestamp())
        timestamped_df.write.mode("append").parquet(self._partition(name))

    def entries(self) -> DataFrame:
        """Read this session's parameters and metrics."""
        return scan_or_empty(self.spark, self._partition("entries"), _ENTRIES_SCHEMA)

    def history(self, name: str = "entries") -> DataFrame:
        """Read a table across all sessions, including ``session_id`` and ``logged_at``."""
        return parquet_scan(self.spark, f"{self.root}/{name}")

    def _partition(self, name: str) -> str:
        return f"{self.root}/{name}/session_id={self.session_id}"
