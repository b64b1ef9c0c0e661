"""Incremental processing of dated loads, as an alternative to rebuilding the layers.

``deliveries_df`` holds bronze rows with a ``load_date`` column.
"""

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.errors import TonegaugeError
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.layers import gold_features, rated_corpus, silver_comments
from tonegauge.operators.profiling import dataset_fingerprint
from tonegauge.operators.quality import SILVER_SUITE, validate_suite
from tonegauge.session import materialize, new_scratch_dir
from tonegauge.sources import files
from tonegauge.sources.batch_tables import BatchTable, KeyedTable
from tonegauge.sources.csv_files import list_csv_files, load_date_of, read_csv_files
from tonegauge.sources.lakehouse import GOLD, SILVER, Lakehouse
from tonegauge.sources.tables import replace_partitions, scan_or_empty

LOAD_REPORTS = "quality.loads"
LOAD_FEATURES = "gold.load_features"
FAILED_LOADS = "quarantine.loads"
GOLD_MERGES = "gold.merges"
REFRESH_LOG = "quality.refreshes"
REFRESH_LOG_SCHEMA = (
    "load_date date, replaced boolean, visible_load_date date, n_silver bigint, n_gold bigint, "
    "dataset_hash string"
)

# Batch ID of the initial snapshot. Each load uses its date's ordinal as its batch ID.
_START = 0
_STARTED_LOADS_SCHEMA = "load_date date, checksum string"
_MERGED_GOLD_SCHEMA = (
    "comment_id string, comment_text string, comment_length int, word_count int, "
    "uppercase_ratio double, exclamation_count int, toxicity double, feature_timestamp timestamp, "
    "last_load_date date, change_type string"
)


def publish_valid_loads(lake: Lakehouse, deliveries_df: DataFrame) -> DataFrame:
    """Validate each load separately, publish features for valid loads and quarantine the rest.

    All loads share the same few Spark jobs. Each output is partitioned by ``load_date``, so
    rerunning a load overwrites only its own output, whether it previously passed or failed.
    Returns one summary row per load.
    """
    deliveries_df = materialize(deliveries_df)
    load_counts_df = deliveries_df.groupBy("load_date").agg(
        F.count("*").alias("n_records")
    )
    silver_df = materialize(silver_comments(deliveries_df, by=["load_date"]))
    report_df = materialize(
        validate_suite(
            silver_df, SILVER_SUITE, groups=load_counts_df.select("load_date")
        )
    )
    replace_partitions(report_df, lake.path(LOAD_REPORTS), "load_date")

    results_df = report_df.groupBy("load_date").agg(
        F.max("element_count").alias("n_silver"), F.bool_and("success").alias("passed")
    )
    results = results_df.collect()
    passed_dates = [load.load_date for load in results if load.passed]
    dates_without_gold = [
        load.load_date for load in results if not (load.passed and load.n_silver)
    ]
    is_valid = F.col("load_date").isin(passed_dates)
    gold_df = gold_features(silver_df.filter(is_valid), keep=["load_date"])
    replace_partitions(
        gold_df, lake.path(LOAD_FEATURES), "load_date", emptied=dates_without_gold
    )
    replace_partitions(
        deliveries_df.filter(~is_valid),
        lake.path(FAILED_LOADS),
        "load_date",
        passed_dates,
    )

    stored_df = scan_or_empty(
        lake.spark, lake.path(LOAD_FEATURES), gold_df.schema.toDDL()
    )
    published_counts_df = (
        stored_df.filter(is_valid)
        .groupBy("load_date")
        .agg(F.count("*").alias("n_published"))
    )
    summary_df = load_counts_df.join(results_df, "load_date").join(
        published_counts_df, "load_date", "left"
    )
    return summary_df.fillna(0, "n_published")


def refresh_layers(lake: Lakehouse, bronze_df: DataFrame) -> bool:
    """Fully refresh silver and gold if the new silver passes validation; return whether it did.

    Both tables are staged and the report is written before publishing, so a refresh that fails or
    is interrupted before then leaves the previous tables unchanged.
    """
    staged_silver = lake.stage(SILVER, silver_comments(bronze_df))
    report_df = lake.validation_report(
        "silver", validate_suite(staged_silver.rows, SILVER_SUITE)
    )
    if not report_df.first().suite_success:
        return False
    staged_gold = lake.stage(GOLD, gold_features(staged_silver.rows))
    lake.publish(staged_silver)
    lake.publish(staged_gold)
    return True


def refresh_from_deliveries(lake: Lakehouse, csv_path: str) -> DataFrame:
    """Run ``refresh_layers`` for each load in date order and return the full refresh log.

    The log records the published state after each refresh. A rerun resumes at the first unlogged
    load. Raises ``TonegaugeError`` if that load predates a logged one, or if a logged load has
    new files.
    """
    schema = f"{REFRESH_LOG_SCHEMA}, n_files int"
    refresh_log = BatchTable(lake.spark, lake.path(REFRESH_LOG), schema)
    entries_by_date = {row.load_date: row for row in refresh_log.read().collect()}
    latest_date = max(entries_by_date, default=date.min)
    visible_date = (
        entries_by_date[latest_date].visible_load_date if entries_by_date else None
    )
    sorted_paths = sorted(list_csv_files(lake.spark, csv_path), key=load_date_of)
    for load_date, group in groupby(sorted_paths, load_date_of):
        paths = list(group)
        if (
            load_date in entries_by_date
            and len(paths) <= entries_by_date[load_date].n_files
        ):
            continue
        if load_date <= latest_date:
            raise TonegaugeError(
                f"files of {load_date} came after the refresh of {latest_date}"
            )
        replaced = refresh_layers(lake, read_csv_files(lake.spark, paths))
        visible_date = load_date if replaced else visible_date
        entry = (
            load_date,
            replaced,
            visible_date,
            *_published_layer_stats(lake),
            len(paths),
        )
        refresh_log.write(
            load_date.toordinal(), literal_frame(lake.spark, [entry], schema)
        )
    return refresh_log.read().drop("n_files")


def merge_into_gold(lake: Lakehouse, deliveries_df: DataFrame) -> list[date]:
    """Upsert pending loads into the lakehouse's gold table and return their dates.

    Each load writes only its own rows. The result is then published atomically as
    ``gold.comment_features``. Rebuilding gold from silver starts a new merge history.
    """
    gold_df = lake.table_scan(GOLD)
    merges_path = lake.path(GOLD_MERGES)
    base_version = lake.current_version(GOLD)
    if "last_load_date" in gold_df.columns:
        base_version = files.list_partition_numbers(lake.spark, merges_path, "base")[-1]
    incremental_gold = IncrementalGold(lake.spark, f"{merges_path}/base={base_version}")
    incremental_gold.start(gold_df)
    applied_dates = incremental_gold.apply(deliveries_df)
    publish_marker = f"{merges_path}/base={base_version}/published={incremental_gold.table.changes.batch_ids()[-1]}"
    if not files.exists(lake.spark, publish_marker):
        lake.table_replace(GOLD, incremental_gold.read())
        files.make_dir(lake.spark, publish_marker)
    return applied_dates


class IncrementalGold:
    """A gold table maintained by upserting each load on ``comment_id``.

    ``change_type`` is ``kept`` for rows no load has touched, ``inserted`` for rows added by a load,
    and ``updated`` for rows of the initial snapshot that a load has re-rated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{path}/table", _MERGED_GOLD_SCHEMA, ["comment_id"]
        )
        # Write-ahead log of loads, exempt from retention to preserve the full history.
        self.loads = BatchTable(spark, f"{path}/loads", _STARTED_LOADS_SCHEMA)

    def start(self, corpus_df: DataFrame) -> None:
        """Write the initial snapshot from a rated corpus, unless already initialized."""
        if not self.table.changes.batch_ids():
            audit_cols = {
                "last_load_date": F.lit(None).cast("date"),
                "change_type": F.lit("kept"),
            }
            self.table.upsert(_START, gold_features(corpus_df).withColumns(audit_cols))

    def apply(self, deliveries_df: DataFrame) -> list[date]:
        """Upsert pending loads in date order and return their dates.

        Replaying the same input is idempotent. Rather than silently skipping a load, raises
        ``TonegaugeError`` if a new load predates an applied one (it would overwrite newer ratings),
        if an applied load's ratings have changed, or if an interrupted load is not resubmitted.
        """
        upserts_df = self._stage(deliveries_df)
        checksum = F.sum(
            F.xxhash64("comment_id", "toxicity").cast("decimal(28, 0)")
        ).cast("string")
        incoming_checksums = dict(
            upserts_df.groupBy("last_load_date").agg(checksum).collect()
        )
        logged_checksums = dict(self.loads.read().collect())
        if changed_dates := [
            d
            for d in logged_checksums
            if incoming_checksums.get(d, logged_checksums[d]) != logged_checksums[d]
        ]:
            raise TonegaugeError(
                f"the load of {min(changed_dates)} has changed since it was applied; "
                "deliver its new records under a later date"
            )
        latest_date = max(logged_checksums, default=date.min)
        pending_dates = sorted(incoming_checksums.keys() - logged_checksums.keys())
        if pending_dates and pending_dates[0] < latest_date:
            raise TonegaugeError(
                f"the load of {pending_dates[0]} comes after that of {latest_date}"
            )
        if logged_checksums and not self.table.changes.has(latest_date.toordinal()):
            if latest_date not in incoming_checksums:
                raise TonegaugeError(
                    f"the load of {latest_date} was interrupted; offer it again"
                )
            pending_dates.insert(0, latest_date)
        for load_date in pending_dates:
            entry_df = literal_frame(
                self.spark,
                [(load_date, incoming_checksums[load_date])],
                _STARTED_LOADS_SCHEMA,
            )
            self.loads.write(load_date.toordinal(), entry_df)
            self.table.upsert(
                load_date.toordinal(),
                upserts_df.filter(F.col("last_load_date") == load_date),
            )
        return pending_dates

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.table.read()

    def _stage(self, deliveries_df: DataFrame) -> DataFrame:
        """Compute all upserts with a single read of gold and stage them, partitioned by load."""
        loads_df = gold_features(
            rated_corpus(deliveries_df, by=["load_date"]), keep=["load_date"]
        )
        loads_df = materialize(loads_df)
        is_original = F.col("change_type") != "inserted"
        originals_df = self.table.read(
            among=loads_df.select("comment_id"), where=is_original
        )
        originals_df = originals_df.select(
            "comment_id", F.lit("updated").alias("change_type")
        )
        upserts_df = loads_df.join(originals_df, "comment_id", "left").fillna(
            "inserted", "change_type"
        )
        upserts_df = upserts_df.withColumnRenamed("load_date", "last_load_date")
        staging_dir = new_scratch_dir(self.spark, "pending-loads")
        upserts_df.write.partitionBy("last_load_date").parquet(staging_dir)
        return self.spark.read.schema(upserts_df.schema).parquet(staging_dir)


def _published_layer_stats(lake: Lakehouse) -> tuple[int, int, str | None]:
    """Return the published silver and gold row counts and the hash of gold's comment texts."""
    if lake.current_version(GOLD) is None:
        return 0, 0, None
    fingerprint = dataset_fingerprint(
        lake.layer_sql(f"SELECT comment_text FROM {GOLD}")
    ).first()
    return lake.table_scan(SILVER).count(), fingerprint.n_rows, fingerprint.dataset_hash
