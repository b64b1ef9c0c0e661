"""Full refresh of the medallion pipeline: CSV to bronze, silver, validation and gold.

Each stage reads the previous stage's stored output and overwrites its own, so stages can run
independently and are safe to rerun.
"""

import logging
import reprlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.operators.frames import preview
from tonegauge.operators.layers import gold_features, score_rejects, silver_comments
from tonegauge.operators.quality import (
    BRONZE_SUITE,
    SILVER_SUITE,
    raise_on_failure,
    validate_suite,
)
from tonegauge.sources.csv_files import scan_csv
from tonegauge.sources.lakehouse import GOLD, SILVER, Lakehouse

SCORE_REJECTS = "quarantine.score_rejects"

log = logging.getLogger(__name__)


def ingest(lake: Lakehouse, csv_path: str, keep_extra_cols: bool = False) -> DataFrame:
    """Overwrite bronze with typed rows from CSV files and return it; see ``scan_csv``."""
    return lake.bronze_write(scan_csv(lake.spark, csv_path, keep_extra_cols))


def validate_bronze(lake: Lakehouse, bronze_df: DataFrame) -> DataFrame:
    """Count null, negative and duplicate values in bronze and return the stored report."""
    return lake.validation_report("bronze", validate_suite(bronze_df, BRONZE_SUITE))


def quarantine_rejects(lake: Lakehouse, bronze_df: DataFrame) -> DataFrame:
    """Overwrite and return the quarantine table of bronze rows rejected for invalid scores."""
    return lake.files_replace(SCORE_REJECTS, score_rejects(bronze_df))


def build_silver(lake: Lakehouse, bronze_df: DataFrame) -> DataFrame:
    """Rebuild the silver table from bronze and return it."""
    preview_lines = [
        " | ".join(map(reprlib.repr, row)) for row in preview(bronze_df).collect()
    ]
    log.info(
        "bronze begins with:\n%s",
        "\n".join([" | ".join(bronze_df.columns), *preview_lines]),
    )
    return lake.table_replace(SILVER, silver_comments(bronze_df))


def validate_silver(lake: Lakehouse) -> DataFrame:
    """Validate the silver table and return the stored report. Failed checks do not raise."""
    return lake.validation_report(
        "silver", validate_suite(lake.table_scan(SILVER), SILVER_SUITE)
    )


def build_gold(lake: Lakehouse, as_of: datetime | None = None) -> DataFrame:
    """Rebuild the gold table from the stored silver table and return it."""
    return lake.table_replace(GOLD, gold_features(lake.table_scan(SILVER), as_of))


def run_medallion_pipeline(
    lake: Lakehouse, csv_path: str, gate: bool = False, keep_extra_cols: bool = False
) -> DataFrame:
    """Run all four stages and return gold with the silver validation result as ``validated``.

    A failed validation only logs a warning by default. With ``gate``, it raises before gold is
    built.
    """
    build_silver(lake, ingest(lake, csv_path, keep_extra_cols))
    report_df = validate_silver(lake)
    if gate:
        raise_on_failure(report_df)
    passed = report_df.first().suite_success
    if not passed:
        log.warning("silver failed validation; see %s", lake.path("quality.silver"))
    return build_gold(lake).withColumn("validated", F.lit(passed))
