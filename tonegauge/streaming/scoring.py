"""Jobs that classify comments as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import is_flagged
from tonegauge.operators.activity import find_flagged_streaks
from tonegauge.operators.frames import repartition_small_scan
from tonegauge.operators.joins import salted_lookup
from tonegauge.operators.models import TextModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.tfidf import tokenize_documents
from tonegauge.session import cached, materialize
from tonegauge.sources.batch_tables import BatchTable, KeyedTable
from tonegauge.sources.registry import ModelRegistry
from tonegauge.streaming.base import BatchJob, EventLogJob
from tonegauge.streaming.steps import SequenceJob

PREDICTIONS_SCHEMA = "seq bigint, comment_id string, model_version bigint, probability double, prediction int"
ALERTS_SCHEMA = "alert_seq bigint, user_id string, first_seq bigint, alert_at timestamp"


class LiveScorer(EventLogJob):
    """Appends a prediction for every valid log record.

    The production model version is pinned at startup. With ``follow``, it is refreshed before each
    micro-batch instead, and the last loaded model keeps serving if no version is in production.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: ModelRegistry,
        follow: bool = False,
        strict: bool = False,
    ):
        super().__init__(spark, root, strict)
        self.registry = registry
        self.follow = follow
        self.predictions = BatchTable(spark, f"{root}/predictions", PREDICTIONS_SCHEMA)
        self.model = registry.model_read()
        self._scorer = Scorer.of(self.model)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        production_model = self.registry.find() if self.follow else None
        if (
            production_model is not None
            and production_model.version != self.model.version
        ):
            self.model, self._scorer = production_model, Scorer.of(production_model)
        with self.usable_events(batch, batch_id) as events:
            documents = tokenize_documents(
                events, "message", "seq", F.col("id").alias("comment_id")
            )
            scored = self._scorer.score(documents)
            self.predictions.write(
                batch_id, scored.select("*", self.model.version_column())
            )

    def result(self) -> DataFrame:
        return self.predictions.read()


class ToxicityWindows(BatchJob):
    """Maintains the share of flagged events per sliding event-time window.

    Totals are stored in a table rather than in watermarked state, so late events are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: TextModel,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, root)
        self._scorer = Scorer.of(model)
        self._window = F.window("ts", length, slide)
        schema = "window_start timestamp, n_events bigint, n_flagged bigint, probability_sum double"
        self.windows = KeyedTable(spark, f"{root}/windows", schema, ["window_start"])

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("seq", "ts", "message").dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._scorer.score(
            tokenize_documents(
                repartition_small_scan(batch, "seq"), "message", "seq", "ts"
            )
        )
        increments = scored.groupBy(self._window["start"].alias("window_start")).agg(
            F.count("*").alias("n_events"),
            F.count_if(is_flagged()).alias("n_flagged"),
            F.sum("probability").alias("probability_sum"),
        )
        self.windows.add(batch_id, increments)

    def result(self) -> DataFrame:
        n_events = F.col("n_events")
        return self.windows.read().select(
            "window_start",
            n_events,
            "n_flagged",
            (F.col("n_flagged") / n_events).alias("flagged_share"),
            (F.col("probability_sum") / n_events).alias("mean_probability"),
        )


class RepeatOffenderAlerts(SequenceJob):
    """Appends one alert when an author reaches ``length`` consecutive flagged comments.

    Between steps, the job stores each author's last ``seq`` and the first events of any open
    streak. An event that arrives out of order for its author would invalidate finalized streaks,
    so it is quarantined in ``out_of_order``.
    """

    def __init__(
        self, spark: SparkSession, root: str, model: TextModel, length: int = 3
    ):
        super().__init__(spark, root)
        self._scorer = Scorer.of(model)
        self.length = length
        self.alerts = BatchTable(spark, f"{root}/alerts", ALERTS_SCHEMA)
        self.out_of_order = BatchTable(
            spark, f"{root}/out_of_order", "seq bigint, user_id string"
        )
        schema = "user_id string, last_seq bigint, seqs array<bigint>"
        self.authors = KeyedTable(spark, f"{root}/authors", schema, ["user_id"])

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("seq", "user_id", "arrived_at", "message").dropna()

    def process_step(self, df: DataFrame, step_id: int) -> None:
        documents = tokenize_documents(
            repartition_small_scan(df, "seq"), "message", "seq", "user_id", "arrived_at"
        )
        scored = materialize(self._scorer.score(documents).drop("probability"))
        author_state = materialize(
            self.authors.read(before=step_id, among=scored.select("user_id"))
        )
        scored = self._in_order(scored, author_state, step_id)
        restored_events = author_state.selectExpr(
            "user_id", "explode(seqs) AS seq", "1 AS prediction"
        )
        events = scored.unionByName(restored_events, allowMissingColumns=True)
        with cached(find_flagged_streaks(events, self.length)) as streaks:
            self._write_alerts(streaks, step_id)
            open_streaks = streaks.filter("is_open").selectExpr(
                "user_id", "head.seq AS seqs"
            )
            last_seqs = scored.groupBy("user_id").agg(F.max("seq").alias("last_seq"))
            self.authors.upsert(
                step_id, last_seqs.join(open_streaks, "user_id", "left")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _in_order(
        self, scored: DataFrame, author_state: DataFrame, step_id: int
    ) -> DataFrame:
        """Return the events after their author's ``last_seq`` and quarantine the rest."""
        is_out_of_order = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        first_seqs = scored.groupBy("user_id").agg(F.min("seq").alias("seq"))
        if first_seqs.join(author_state, "user_id").filter(is_out_of_order).isEmpty():
            return scored
        joined = salted_lookup(
            scored, author_state.drop("seqs"), "user_id", spread_by="seq"
        )
        self.out_of_order.write(
            step_id, joined.filter(is_out_of_order).select("seq", "user_id")
        )
        return joined.filter(~is_out_of_order).drop("last_seq")

    def _write_alerts(self, streaks: DataFrame, step_id: int) -> None:
        # Restored events have no arrival time. If one completes a streak, its alert already exists.
        trigger_event = F.get("head", self.length - 1)
        alerts = streaks.filter(trigger_event["arrived_at"].isNotNull()).select(
            trigger_event["seq"].alias("alert_seq"),
            "user_id",
            F.get("head", 0)["seq"].alias("first_seq"),
            trigger_event["arrived_at"].alias("alert_at"),
        )
        self.alerts.write(step_id, alerts)
