"""Backtest continuous retraining on historical data before enabling it in production."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonegauge.functions.binning import search_sorted
from tonegauge.functions.times import utc_date
from tonegauge.operators.frames import empty_frame
from tonegauge.sources.csv_files import stream_csv_files, unpack_deliveries
from tonegauge.sources.event_log import FolderLog
from tonegauge.sources.registry import ModelRegistry
from tonegauge.streaming.retraining import Retrainer
from tonegauge.streaming.scoring import PREDICTIONS_SCHEMA, LiveScorer

_EPOCH = date(1970, 1, 1)


def simulate_retraining(
    corpus: DataFrame,
    csv_records: DataFrame,
    log_records: DataFrame,
    registry: ModelRegistry,
    root: str,
) -> DataFrame:
    """Replay archived deliveries in order through a retrainer, and log records through a scorer.

    Both use a copy of the registry under ``root``. A period runs from one delivery date to the
    next. As in production, its events are scored before retraining on its delivery. The scorer
    starts once a production model exists and then keeps running. Returns one row per delivery,
    with the version that scored the period's events and the retraining decision.
    """
    spark = corpus.sparkSession
    registry = registry.copy_to(f"{root}/registry")
    retrainer = Retrainer(spark, f"{root}/retrainer", registry)
    retrainer.seed(corpus)
    log = FolderLog(spark, f"{root}/log")
    landing_dir = f"{root}/deliveries"
    scorer = _ProductionScorer(log, registry, f"{root}/scorer")

    load_dates = sorted(
        row.load_date for row in csv_records.select("load_date").distinct().collect()
    )
    boundaries = [(load_date - _EPOCH).days for load_date in load_dates[1:]]
    load_period = search_sorted(boundaries, F.unix_date("load_date"), "int")
    event_period = search_sorted(boundaries, F.unix_date(utc_date("arrived_at")), "int")
    deliveries = _write_by_period(
        csv_records.withColumn("period", load_period), f"{root}/archive/csv"
    )
    events = _write_by_period(
        log_records.withColumn("period", event_period), f"{root}/archive/log"
    )
    try:
        for period in range(len(boundaries) + 1):
            in_period = F.col("period") == period
            events.filter(in_period).drop("period").write.mode("append").parquet(
                log.path
            )
            scorer.score_everything()
            unpack_deliveries(deliveries.filter(in_period), landing_dir)
            retrainer.catch_up(stream_csv_files(spark, landing_dir))
        scorer.score_everything()
    finally:
        scorer.stop()

    serving_counts = (
        scorer.predictions()
        .join(events.select("seq", "period"), "seq")
        .groupBy("period", F.col("model_version").alias("serving_version"))
        .agg(F.count("*").alias("n_scored"), F.sum("prediction").alias("n_flagged"))
    )
    decisions = retrainer.result().withColumn("period", load_period)
    return serving_counts.join(decisions, "period", "full").fillna(
        0, ["n_scored", "n_flagged"]
    )


class _ProductionScorer:
    """A scorer that tracks the production model and starts lazily once one exists."""

    def __init__(self, log: FolderLog, registry: ModelRegistry, root: str):
        self._log = log
        self._registry = registry
        self._root = root
        self._scorer: LiveScorer | None = None
        self._query: StreamingQuery | None = None

    def score_everything(self) -> None:
        """Block until every logged record is scored or quarantined; no-op until a model exists."""
        if self._scorer is None:
            if self._registry.find() is None:
                return
            self._scorer = LiveScorer(
                self._log.spark, self._root, self._registry, follow=True
            )
            records = self._log.stream_from_earliest()
            self._query = self._scorer.start(records, every="200 milliseconds")
        n_logged = self._log.read().count()
        while True:
            # This can return early if a trigger listed the source before the latest files arrived.
            self._query.processAllAvailable()
            outputs = (self._scorer.result(), self._scorer.rejects.read())
            if (
                outputs[0].select("seq").union(outputs[1].select("seq")).count()
                >= n_logged
            ):
                return

    def predictions(self) -> DataFrame:
        """Return all predictions made so far."""
        return (
            self._scorer.result()
            if self._scorer
            else empty_frame(self._log.spark, PREDICTIONS_SCHEMA)
        )

    def stop(self) -> None:
        """Stop the scorer if it was started."""
        if self._query is not None:
            self._query.stop()


def _write_by_period(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by period and read it back, to enable partition pruning."""
    df.write.partitionBy("period").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
