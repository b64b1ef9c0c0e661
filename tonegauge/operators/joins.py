"""Skew-tolerant joins that select a join strategy based on measured table sizes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import total
from tonegauge.operators.skew import HotKeys
from tonegauge.session import materialize

BROADCAST_SETTING = "spark.tonegauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Vocabulary size is measured per IDF band; no corpus is large enough to reach the last band.
_BANDS_PER_IDF = 16
_LAST_BAND = 64 * _BANDS_PER_IDF
_PENDING = "_pending"


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame and add a broadcast hint if it fits the broadcast budget.

    Without the hint, Spark only learns an aggregate's size after shuffling the other join side.
    """
    materialized = materialize(df)
    (n_bytes,) = materialized.agg(total(_estimate_row_bytes(materialized))).first()
    return (
        F.broadcast(materialized)
        if n_bytes <= broadcast_budget(df.sparkSession)
        else materialized
    )


def salted_lookup(
    df: DataFrame, table: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    """Left join a possibly skewed ``df`` to a lookup ``table`` with one row per join key.

    Rows with a hot key, including null, are salted by ``spread_by``, and only the lookup rows for
    those keys are replicated. Unlike AQE skew handling, this works when ``table`` is an aggregate.
    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    hot_keys = HotKeys(df, keys)
    if not hot_keys.n_rows:
        return df.join(table, list(keys), "left")
    n_salts = hot_keys.slices_needed()
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


class TermIndex:
    """Vocabulary lookup that measures the table once and picks a join strategy by size.

    A vocabulary within the budget is broadcast in full. Otherwise only the most frequent terms
    are broadcast: these are the hot keys and match most occurrences without a shuffle. The rest
    are sort-merge joined to the rare terms, where AQE handles skew from frequent unknown terms.
    """

    def __init__(
        self, table: DataFrame, idf: Column | None = None, on: Sequence[str] = ()
    ):
        self.table = table
        self.keys = [*on, "term"]
        idf = F.col("idf") if idf is None else idf
        band = F.least(F.floor(idf * _BANDS_PER_IDF), F.lit(_LAST_BAND))
        band_stats = sorted(
            table.groupBy(band)
            .agg(F.count("*"), F.sum(_estimate_row_bytes(table)))
            .collect()
        )
        self.n_terms = sum(n_terms for _, n_terms, _ in band_stats)
        self._is_common = None
        remaining_bytes = broadcast_budget(table.sparkSession)
        for band_id, _, n_bytes in band_stats:
            remaining_bytes -= n_bytes
            if remaining_bytes < 0:
                self._is_common = band < band_id
                break

    def attach(self, occurrences: DataFrame) -> DataFrame:
        """Left join the vocabulary to rows with a ``term``; out-of-vocabulary terms get nulls.

        Unlike ``sums`` and ``unknown``, this reads ``occurrences`` twice for a large vocabulary.
        """
        if self._is_common is None:
            return occurrences.join(F.broadcast(self.table), self.keys, "left")
        joined = self._try_common(occurrences)
        pending = joined.filter(F.col(_PENDING)).select(*occurrences.columns)
        resolved = joined.filter(~F.col(_PENDING)).drop(_PENDING)
        return resolved.unionByName(pending.join(self._rare(), self.keys, "left"))

    def sums(self, occurrences: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Sum named ``values`` per document, given one row with ``tf`` per document and ``term``.

        Each expression may use ``tf`` and vocabulary columns, and must be null for unknown terms.
        """
        doc_cols = [name for name in occurrences.columns if name not in ("term", "tf")]
        sum_exprs = [F.sum(value).alias(name) for name, value in values.items()]
        if self._is_common is None:
            return self.attach(occurrences).groupBy(*doc_cols).agg(*sum_exprs)

        # Pre-aggregate each document's common terms into one row. It passes through the rare-term
        # join with a numeric hash as its key, which avoids skew and cannot match a real term.
        pending_cols = [
            F.when(F.col(_PENDING), F.col(name)).alias(name) for name in ("term", "tf")
        ]
        partial = (
            self._try_common(occurrences)
            .groupBy(*doc_cols, *pending_cols)
            .agg(*sum_exprs)
        )
        keyed = partial.withColumn(
            "term", F.coalesce("term", F.hash(*doc_cols).cast("string"))
        )
        total_exprs = [
            F.sum(F.coalesce(name, value)).alias(name) for name, value in values.items()
        ]
        return (
            keyed.join(self._rare(), self.keys, "left")
            .groupBy(*doc_cols)
            .agg(*total_exprs)
        )

    def unknown(self, occurrences: DataFrame) -> DataFrame:
        """Return the rows whose ``term`` is not in the vocabulary."""
        if self._is_common is None:
            return occurrences.join(F.broadcast(self.table), self.keys, "left_anti")
        common_terms = F.broadcast(self.table.filter(self._is_common))
        pending = occurrences.join(common_terms, self.keys, "left_anti")
        return pending.join(self._rare(), self.keys, "left_anti")

    def _try_common(self, occurrences: DataFrame) -> DataFrame:
        common_terms = self.table.filter(self._is_common).withColumn(
            _PENDING, F.lit(False)
        )
        keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in self.keys))
        joined = occurrences.join(F.broadcast(common_terms), self.keys, "left")
        return joined.withColumn(_PENDING, F.coalesce(_PENDING, keys_not_null))

    def _rare(self) -> DataFrame:
        return self.table.filter(~self._is_common).hint("merge")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's hash table size: variable-length data, 8 bytes per field and overhead."""
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_cols)
    return sum(lengths, F.lit(8 * len(df.columns) + 64))
