"""Incremental sessionization of events by author."""

from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.times import DAY_SECONDS, add_seconds
from tonegauge.operators.activity import (
    SESSION_GAP_SECONDS,
    SESSION_TOTALS,
    merge_sessions,
    build_session_fragments,
)
from tonegauge.session import cached
from tonegauge.sources.batch_tables import KeyedTable
from tonegauge.streaming.base import BatchJob

# Limits the size of the scan predicate; scanning the remaining gaps does not affect correctness.
_MAX_SKIPPED_GAPS = 31


class UserSessions(BatchJob):
    """Maintains one row per author and session, including open sessions.

    Spark's ``session_window`` requires a watermark and drops late data. This job merges each batch
    into the stored sessions, so an arbitrarily late event can extend a session or merge two.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, root)
        self.gap = gap_seconds
        total_fields = ", ".join(f"{name} bigint" for name in SESSION_TOTALS)
        schema = (
            f"user_id string, first_ts timestamp, last_ts timestamp, {total_fields}"
        )
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            schema,
            ["user_id", "first_ts"],
            sort_by=["last_ts"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("user_id", "ts", "message").dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(build_session_fragments(batch, self.gap)) as fragments:
            stored = self.sessions_in_reach(fragments, before=batch_id)
            merged = merge_sessions(fragments.unionByName(stored), self.gap)
            with cached(stored), cached(merged):
                changed = merged.join(
                    stored, [*self.sessions.keys, "n_events"], "left_anti"
                )
                superseded = stored.join(merged, self.sessions.keys, "left_anti")
                self.sessions.upsert(batch_id, changed, removed=superseded)

    def sessions_in_reach(
        self, fragments: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the stored sessions that ``fragments`` could extend.

        The scan is limited to the affected days and then to each author's time range, so a single
        late event does not load every other author's history.
        """
        start = add_seconds("first_ts", -self.gap)
        end = add_seconds("last_ts", self.gap)
        days = F.sequence(
            *(F.floor(F.unix_seconds(bound) / DAY_SECONDS) for bound in (start, end))
        )
        affected_days = sorted(
            row[0] for row in fragments.select(F.explode(days)).distinct().collect()
        )
        day_predicates = [
            _overlaps(
                *(F.timestamp_seconds(F.lit(day * DAY_SECONDS)) for day in day_range)
            )
            for day_range in _build_day_ranges(affected_days)
        ]
        by_author = fragments.groupBy(F.col("user_id").alias("author"))
        return self.sessions.read(
            before,
            among=by_author.agg(F.min(start).alias("start"), F.max(end).alias("end")),
            on=(F.col("user_id") == F.col("author"))
            & _overlaps(F.col("start"), F.col("end")),
            where=reduce(or_, day_predicates, F.lit(False)),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def _overlaps(start: Column, end: Column) -> Column:
    return (F.col("last_ts") >= start) & (F.col("first_ts") <= end)


def _build_day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Build half-open ranges covering ``days`` (sorted ascending), skipping the widest gaps."""
    gaps = [
        (day + 1, next_day) for day, next_day in pairwise(days) if next_day > day + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]
    )
    bounds = [days[0], *chain.from_iterable(widest_gaps), days[-1] + 1] if days else []
    return list(zip(bounds[::2], bounds[1::2]))
