"""Exact deduplication of new documents against a perfect-hash index of historical documents.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The canonical document of each group is the one with the most code points, with ties broken
by smallest id. Digests are shuffled instead of text, and duplicates are counted map-side before the
shuffle. See ``Corpus.of`` for null and duplicate ids. Other columns are ignored, and empty input
produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.llm.corpus import WHITE_SPACE, Corpus, compute_num_partitions, store
from tonegauge.llm.perfect_hash import PerfectHash
from tonegauge.operators.frames import task_count
from tonegauge.operators.joins import salted_lookup

SHARD_DIGESTS = 1 << 18

_CANONICAL_COLUMNS = ("keep_id", "keep_chars", "group_size")
_SHARD_SCHEMA = "shard bigint, level_cells array<bigint>, bits binary, slots binary"
_SLOT = np.dtype(
    [("digest", "<u8", 4), *((name, "<i8") for name in _CANONICAL_COLUMNS)]
)


def fingerprints(docs: DataFrame | Corpus) -> DataFrame:
    """Materialize ``doc_id``, ``n_chars`` and the SHA-256 ``digest`` of the whitespace-free text."""
    normalized_text = F.regexp_replace("text", f"[{WHITE_SPACE}]+", "")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    digest = F.unhex(F.sha2(normalized_text, 256)).alias("digest")
    return store(
        Corpus.of(docs).texts.select("doc_id", n_chars, digest), "fingerprints"
    )


@dataclass(frozen=True)
class DigestIndex:
    """An index of the distinct digests of historical documents, with one row per shard.

    Each shard holds a minimal perfect hash and its slots. A slot stores the full digest, the id and
    length of the canonical document, and the number of documents with that digest.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, history: DataFrame, shard_digests: int = SHARD_DIGESTS
    ) -> "DigestIndex":
        """Build an index from the output of ``fingerprints``."""
        n_tasks = task_count(history.sparkSession)
        n_shards = max(
            compute_num_partitions(history.count(), shard_digests), 4 * n_tasks
        )
        groups = _aggregate_by_digest(history, F.lit(True)).withColumn(
            "shard", _shard_id(n_shards)
        )
        shards = groups.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
        return cls(store(shards, "digest-index"), n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, n_shards bigint").parquet(path)
        return cls(
            shards.drop("n_shards"), shards.agg(F.max("n_shards")).first()[0] or 1
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.withColumn(
            "n_shards", F.lit(self.n_shards).cast("bigint")
        ).write.parquet(path)

    def resolve(
        self, fingerprints_df: DataFrame, is_new: Column | None = None
    ) -> DataFrame:
        """Resolve each ``fingerprints`` row to its canonical document, whether new or historical.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``in_history``. A new duplicate becomes canonical if it outranks the indexed document. The
        input may include rows that are already indexed, but ``is_new`` must be false for them to
        avoid double counting.
        """
        groups = _aggregate_by_digest(
            fingerprints_df, F.lit(True) if is_new is None else is_new
        )
        fields = ", ".join(
            f"{prefix}{name} bigint"
            for prefix in ("", "old_")
            for name in _CANONICAL_COLUMNS
        )
        probed = (
            groups.withColumn("shard", _shard_id(self.n_shards))
            .groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(_probe_shard, f"digest binary, {fields}")
        )
        keep_old = _dedup_priority("old_keep_chars", "old_keep_id") >= _dedup_priority(
            "keep_chars", "keep_id"
        )
        resolved = probed.select(
            "digest",
            F.when(keep_old, F.col("old_keep_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            (F.col("group_size") + F.coalesce("old_group_size", F.lit(0))).alias(
                "group_size"
            ),
            F.col("old_keep_id").isNotNull().alias("in_history"),
        )
        return salted_lookup(
            fingerprints_df, resolved, "digest", spread_by="doc_id"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "in_history",
        )


def find_exact_duplicates(docs: DataFrame | Corpus) -> DataFrame:
    """Run ``DigestIndex.resolve`` on every document of a corpus that has no index yet.

    The lower half of the id range is indexed as history and the upper half is treated as new. Only
    ``in_history`` depends on the split point.
    """
    fingerprints_df = fingerprints(docs)
    min_id, max_id = fingerprints_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_new = F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2
    return DigestIndex.build(fingerprints_df.filter(~is_new)).resolve(
        fingerprints_df, is_new
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep only the canonical document of each duplicate group, preserving the schema."""
    corpus = Corpus.of(docs)
    return corpus.without(find_exact_duplicates(corpus).filter("not kept"))


def _dedup_priority(length_col: str, id_col: str) -> Column:
    """Build a sort key that ranks the canonical document highest and a missing document lowest."""
    return F.struct(
        F.col(length_col).alias("n_chars"), F.bitwise_not(id_col).alias("earliness")
    )


def _aggregate_by_digest(fingerprints_df: DataFrame, condition: Column) -> DataFrame:
    """Return each digest's canonical document and row count among rows matching ``condition``."""
    best = F.max(F.when(condition, _dedup_priority("n_chars", "doc_id")))
    return fingerprints_df.groupBy("digest").agg(
        F.bitwise_not(best["earliness"]).alias("keep_id"),
        best["n_chars"].alias("keep_chars"),
        F.count_if(condition).alias("group_size"),
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _digests_to_numpy(groups: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(groups["digest"].to_pylist()), "<u8").reshape(-1, 4)


def _build_shard(groups: pa.Table) -> pa.Table:
    digests = _digests_to_numpy(groups)
    perfect_hash = PerfectHash.build(digests)
    slot_indices = perfect_hash.slots(digests)
    slots = np.empty(len(digests), _SLOT)
    slots["digest"][slot_indices] = digests
    for name in _CANONICAL_COLUMNS:
        slots[name][slot_indices] = groups[name].to_numpy()
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "level_cells": [perfect_hash.level_cells],
            "bits": [perfect_hash.bits],
            "slots": [slots.tobytes()],
        }
    )


def _probe_shard(groups: pa.Table, index: pa.Table) -> pa.Table:
    """Add the indexed canonical document to each group whose slot holds the same full digest."""
    digests = _digests_to_numpy(groups)
    slots, is_member = np.zeros(len(digests), _SLOT), np.zeros(len(digests), bool)
    for shard in index.to_pylist():
        slot_indices = PerfectHash(shard["level_cells"], shard["bits"]).slots(digests)
        slots = np.frombuffer(shard["slots"], _SLOT)[slot_indices]
        is_member = (slots["digest"] == digests).all(axis=1)
    old_columns = {
        f"old_{name}": pa.array(slots[name].copy(), mask=~is_member)
        for name in _CANONICAL_COLUMNS
    }
    return pa.table(
        {name: groups[name] for name in ("digest", *_CANONICAL_COLUMNS)} | old_columns
    )
