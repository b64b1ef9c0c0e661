"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Compute each shingle's frequency and first document. With shingles ordered from rare to frequent,
   similar sets must overlap in their prefixes (prefix filtering), so boilerplate has no effect.
2. Group documents into canopies by the first document of their prefix shingles. Every similar pair
   shares a canopy, and most documents belong to none.
3. Split canopies into tiles of bounded size. Each task builds a signature tree over one tile, or
   two tiles of a large canopy, and self-joins it.

Hashes are only used to generate candidates; similarity is computed from the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.llm.blocks import split_batches
from tonegauge.llm.components import connected_components
from tonegauge.llm.corpus import Corpus, store
from tonegauge.llm.postings import Columns, find_duplicate_keys
from tonegauge.llm.shingles import hashed_shingles, numbered_shingles
from tonegauge.llm.signature_tree import SignatureTree
from tonegauge.operators.joins import salted_lookup

TILE_SHINGLES = 1 << 18
TILE_DOCUMENTS = 256

_BYTES_PER_WORD = 6


class JaccardJoin:
    """Match documents whose shingle sets satisfy 100 * intersection >= ``percent`` * union.

    Null text is treated as empty, and texts with no words never match. Exact duplicates are
    compared once, using the copy with the smallest id. See ``Corpus.of`` for null and duplicate
    ids. Other columns are ignored, and empty input yields empty output. ``tile_documents`` limits
    the work per task and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame | Corpus,
        shingle_words: int = 5,
        percent: int = 75,
        tile_documents: int = TILE_DOCUMENTS,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100"
            )
        self._corpus = Corpus.of(docs)
        self._shingle_words = shingle_words
        self._percent = percent
        self._tile_documents = tile_documents
        count_fn = partial(_count_shingles, shingle_words)
        hashed_df = self._corpus.texts.withColumn(
            "digest", F.unhex(F.sha2("text", 256))
        )
        sizes = hashed_df.mapInArrow(
            count_fn, "doc_id bigint, digest binary, n_shingles bigint"
        )
        self._sizes = store(sizes, "shingle-counts")
        by_digest = self._sizes.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        self._distinct = store(
            by_digest.agg(F.min("doc_id").alias("doc_id")), "distinct-texts"
        )
        self._members = store(self._canopy_members(), "canopies")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``copy_of`` is the
        smallest id with identical text. The cost for a large cluster of near duplicates is linear
        rather than quadratic: two different tilings connect it, and only documents still outside
        their canopy's largest component are then compared across tiles.
        """
        tilings = F.when(F.col("n_tiles") > 1, F.array(F.lit(0), F.lit(1)))
        tiled = self._members.withColumn(
            "tiling", F.explode(tilings.otherwise(F.array(F.lit(0))))
        )
        task = F.struct(
            "tiling", _assign_tile(F.col("n_tiles"), "tiling").alias("tile")
        )
        edges = self._connect(
            tiled.withColumns({"task": task, "label": F.col("doc_id")})
        )
        roots = connected_components(edges)

        multi_tile_members = self._members.filter("n_tiles > 1")
        if not multi_tile_members.isEmpty():
            labelled = multi_tile_members.join(
                roots.toDF("doc_id", "root"), "doc_id", "left"
            )
            labelled = store(
                labelled.withColumn("label", F.coalesce("root", "doc_id")), "labelled"
            )
            cross_tile_edges = store(
                self._connect(_build_tile_pairs(labelled)), "bridges"
            )
            if not cross_tile_edges.isEmpty():
                roots = connected_components(roots.union(cross_tile_edges))

        lookup_df = self._distinct.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        lookup_df = lookup_df.select("digest", "root", F.col("doc_id").alias("copy_of"))
        return salted_lookup(
            self._sizes, lookup_df, "digest", spread_by="doc_id"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "copy_of", "doc_id").alias("component_id"),
            F.coalesce("copy_of", "doc_id").alias("copy_of"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts, with their ``n_common`` and ``jaccard``.

        The ids are ``copy_of`` values from ``components``, with ``doc_id`` < ``other_id``. Unlike
        ``components``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        tasks = _build_tile_pairs(self._members.withColumn("label", F.col("doc_id")))
        n_words = self._shingle_words
        percent = self._percent
        pairs = tasks.groupBy("canopy", "task").applyInArrow(
            lambda tile: _find_tile_edges(n_words, percent, tile),
            "doc_id bigint, other_id bigint, n_common bigint, jaccard double",
        )
        return pairs.distinct()

    def _connect(self, tasks: DataFrame) -> DataFrame:
        """Return edges between labels that span the connected components within each task."""
        tasks = tasks.select("canopy", "task", "label", "text").groupBy(
            "canopy", "task"
        )
        n_words = self._shingle_words
        percent = self._percent
        return tasks.applyInArrow(
            lambda tile: _find_tile_components(n_words, percent, tile),
            "node bigint, root bigint",
        )

    def _canopy_members(self) -> DataFrame:
        """Return each member's ``canopy``, ``n_tiles``, text and ``share`` of tile capacity."""
        percent = self._percent
        size = F.col("n_shingles")
        max_overlap = F.col("reach")
        min_share = F.lit(1 / self._tile_documents)
        share = F.greatest(F.least(size / TILE_SHINGLES, F.lit(0.5)), min_share)
        candidates = (
            self._reach_per_canopy()
            .join(self._distinct.select("doc_id", "n_shingles"), "doc_id")
            .filter(100 * max_overlap >= percent * size)
            .withColumn("share", share)
        )
        candidates = store(candidates, "candidates")
        canopies = candidates.groupBy("canopy").agg(
            F.count("*").alias("n_members"),
            F.min(size).alias("least_size"),
            _num_tiles(F.col("share")).alias("n_tiles"),
        )
        can_match = (100 + percent) * max_overlap >= percent * (
            size + F.col("least_size")
        )
        members = salted_lookup(candidates, canopies, "canopy", spread_by="doc_id")
        members = members.filter((F.col("n_members") > 1) & can_match)
        members = members.select("canopy", "n_tiles", "doc_id", "share").hint(
            "shuffle_hash"
        )
        return self._corpus.texts.join(members, "doc_id")

    def _reach_per_canopy(self) -> DataFrame:
        """Compute ``reach`` for each document and canopy.

        This is an upper bound on the shingle overlap with any candidate first paired with the
        document in that canopy.
        """
        shared_shingles = find_duplicate_keys(
            self._corpus.texts,
            partial(_shingle_postings, self._shingle_words),
            ["doc_id"],
            self._corpus.n_bytes / _BYTES_PER_WORD,
        ).withColumnRenamed("first_doc_id", "canopy")
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("n_postings"), "canopy"
        )
        overlap_bounds = shared_shingles.withColumn(
            "reach", F.sum("n_keys").over(frequency_window)
        )
        return overlap_bounds.groupBy("doc_id", "canopy").agg(
            F.max("reach").alias("reach")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving columns."""
    corpus = Corpus.of(docs)
    components = JaccardJoin(corpus, shingle_words, percent).components()
    return corpus.without(components.filter("component_id != doc_id"))


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate members into tile-pair tasks so that any two with different labels are compared.

    A canopy's largest label gets dedicated tiles, which are not paired with each other.
    """
    labels = members.groupBy("canopy", "label").agg(
        _decimal_sum(F.col("share")).alias("share")
    )
    canopies = labels.groupBy("canopy").agg(
        F.max_by("label", F.struct("share", "label")).alias("main_label"),
        F.ceil(F.max("share")).cast("bigint").alias("n_main"),
        F.ceil(F.sum("share") - F.max("share")).cast("bigint").alias("n_rest"),
    )
    n_main = F.col("n_main")
    n_rest = F.col("n_rest")
    tile = F.col("tile")
    in_main = F.col("label") == F.col("main_label")
    partner_tiles = F.sequence(
        F.lit(0), F.when(in_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    low = F.least(tile, "partner").alias("low")
    high = F.greatest(tile, "partner").alias("high")
    return (
        salted_lookup(members, canopies, "canopy", spread_by="doc_id")
        .filter(n_rest > 0)
        .withColumn(
            "tile",
            F.when(in_main, n_rest + _assign_tile(n_main)).otherwise(
                _assign_tile(n_rest)
            ),
        )
        .withColumn("partner", F.explode(partner_tiles))
        .select("canopy", F.struct(low, high).alias("task"), "label", "text")
    )


def _assign_tile(n_tiles: Column, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("canopy", "doc_id", *salt_cols), n_tiles)


def _decimal_sum(shares: Column) -> Column:
    """Sum as decimals so that the tile count is deterministic across task retries."""
    return F.sum(shares.cast("decimal(12, 9)"))


def _num_tiles(shares: Column) -> Column:
    return F.ceil(_decimal_sum(shares)).cast("bigint")


def _count_shingles(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_indices, _ = hashed_shingles(batch["text"], n_words)
        shingle_counts = pa.array(np.bincount(doc_indices, minlength=len(batch)))
        yield batch.drop_columns("text").append_column("n_shingles", shingle_counts)


def _shingle_postings(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        doc_indices, hashes = hashed_shingles(batch["text"], n_words)
        yield {"key": hashes, "doc_id": batch["doc_id"].to_numpy()[doc_indices]}


def _find_tile_components(n_words: int, percent: int, tile: pa.Table) -> pa.Table:
    labels = tile["label"].to_numpy()
    doc_indices, shingles = numbered_shingles(tile["text"].combine_chunks(), n_words)
    roots = SignatureTree(doc_indices, shingles, len(tile), percent).connect(labels)
    return pa.table({"node": labels, "root": roots}).filter(labels != roots)


def _find_tile_edges(n_words: int, percent: int, tile: pa.Table) -> pa.Table:
    doc_ids = tile["label"].to_numpy()
    doc_indices, shingles = numbered_shingles(tile["text"].combine_chunks(), n_words)
    pairs = SignatureTree(doc_indices, shingles, len(tile), percent).similar_pairs()
    left, right, n_common = np.hstack(
        [np.zeros((3, 0), np.int64), *map(np.stack, pairs)]
    )
    shingle_counts = np.bincount(doc_indices)
    return pa.table(
        {
            "doc_id": np.minimum(doc_ids[left], doc_ids[right]),
            "other_id": np.maximum(doc_ids[left], doc_ids[right]),
            "n_common": n_common,
            "jaccard": n_common
            / (shingle_counts[left] + shingle_counts[right] - n_common),
        }
    )
