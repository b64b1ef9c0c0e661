"""Find repeated byte strings within and across documents using sharded suffix arrays.

A single suffix array would be many times the size of the corpus, and nearly all of its entries
would be unique suffixes. Suffixes are therefore sharded by content first:

1. Each window of ``min_bytes`` selects an anchor (minimizer): its fixed-length substring with the
   smallest hash. Equal windows have equal anchors, so a window with a unique anchor is unique.
2. The remaining windows are bucketed by where their anchor first occurs (the ``home`` column).
   Consecutive windows in the same bucket form a segment, and a bucket contains all occurrences
   of each of its windows.
3. Segments are deduplicated. Buckets that are still too large are split by repeating these steps
   with longer anchors and narrower offset bins.
4. Each task builds a suffix array over a few buckets and scans its LCP interval tree for maximal
   repeats.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.llm.arrays import GOLDEN_RATIO_64, expand_group_indices, mix64
from tonegauge.llm.blocks import TextBlock, split_batches
from tonegauge.llm.corpus import Corpus, compute_num_partitions, store
from tonegauge.llm.postings import Columns, find_duplicate_keys
from tonegauge.llm.suffix_array import SuffixArray
from tonegauge.operators.frames import task_count, union_all
from tonegauge.operators.joins import salted_lookup

SHARD_BYTES = 1 << 16
HOME_PARTITION_BYTES = 1 << 20

_ANCHOR_BLOCK_BYTES = 1 << 15
_CHUNK_BYTES = 1 << 17
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class RepeatIndex:
    """An index of a corpus's repeated substrings of at least ``min_bytes`` UTF-8 bytes.

    Matches never cross document boundaries and may overlap themselves. Null text is treated as
    empty. See ``Corpus.of`` for null and duplicate ids. Other columns are ignored, and empty input
    gives empty output. ``home_bytes`` limits the work per task and never affects what is removed.
    """

    def __init__(
        self,
        docs: DataFrame | Corpus,
        min_bytes: int = 100,
        home_bytes: int = HOME_PARTITION_BYTES,
    ):
        if min_bytes < 1:
            raise ValueError("a repeat has at least one byte")
        self._corpus = Corpus.of(docs)
        self._min_bytes = min_bytes
        self._contents = self._corpus.texts.select(
            "doc_id", F.col("text").cast("binary").alias("content")
        )
        passages = self._contents.withColumn("start", F.lit(0))
        n_bytes = self._corpus.n_bytes
        all_segments = []
        all_distinct = []
        self._n_bytes = 0
        # (anchor length, offset bin width) per pass. In the last, a bucket is a few whole windows.
        passes = [
            (ceil(min_bytes / 2), 1 << 40),
            (ceil(0.75 * min_bytes), 128),
            (min_bytes, 32),
        ]
        for pass_number, (anchor_bytes, bin_bytes) in enumerate(passes, 1):
            is_last = pass_number == len(passes)
            segments = self._segments(passages, n_bytes, anchor_bytes, bin_bytes)
            distinct, bucket_sizes = _deduplicate_segments(segments)
            is_oversized = (
                F.lit(False) if is_last else F.col("distinct_bytes") > home_bytes
            )
            accepted_bytes, n_bytes = bucket_sizes.agg(
                F.sum(F.when(~is_oversized, F.col("distinct_bytes"))),
                F.sum(F.when(is_oversized, F.col("all_bytes"))),
            ).first()
            self._n_bytes += accepted_bytes or 0
            oversized_buckets = bucket_sizes.filter(is_oversized).select("home")
            for outputs, df in ((all_segments, segments), (all_distinct, distinct)):
                outputs.append(
                    df.join(oversized_buckets, "home", "left_anti") if n_bytes else df
                )
            if not n_bytes:
                break
            passages = segments.join(oversized_buckets, "home", "left_semi").drop(
                "home"
            )
            passages = store(passages, "crowded-segments")
        self._all = union_all(all_segments)
        self._distinct = union_all(all_distinct)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``n_bytes`` for each occurrence of each maximal repeat.

        A group is keyed by ``n_bytes`` and its earliest occurrence, ``first_doc_id`` and
        ``first_start``. A repeat that spans multiple buckets is reported in overlapping pieces,
        one per bucket.
        """
        repeats = self._per_shard(
            _find_shard_repeats,
            "first_doc_id bigint, first_start bigint, n_bytes bigint, digest binary, shift bigint",
        )
        segments = self._all.select(
            "doc_id", "start", _content_digest().alias("digest")
        )
        repeats_by_digest = repeats.groupBy("digest").agg(
            F.collect_list(F.struct(*repeats.columns)).alias("all")
        )
        occurrences = salted_lookup(
            segments, repeats_by_digest, "digest", spread_by="doc_id"
        )
        return occurrences.select("doc_id", "start", F.inline("all")).select(
            "first_doc_id",
            "first_start",
            "n_bytes",
            "doc_id",
            (F.col("start") + F.col("shift")).alias("start"),
        )

    def remove_later_occurrences(self) -> DataFrame:
        """Remove all but the first occurrence of each repeat, ordered by document id and offset.

        Returns one row per document: ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges,
        the ``kept`` bytes, and their decoded ``text``. Characters split by a removal become U+FFFD.
        """
        first_copy_spans = self._per_shard(
            _find_shard_spans, f"doc_id bigint, start bigint, spans {_SPANS_TYPE}"
        )
        full_span = F.array(
            F.struct("start", (F.col("start") + F.col("n_bytes")).alias("end"))
        )
        spans = (
            self._all.select("doc_id", "start", "n_bytes")
            .join(first_copy_spans, ["doc_id", "start"], "left")
            .groupBy("doc_id")
            .agg(
                F.array_sort(
                    F.flatten(F.collect_list(F.coalesce("spans", full_span)))
                ).alias("spans")
            )
        )
        docs_with_spans = self._contents.join(
            store(spans, "spans").hint("shuffle_hash"), "doc_id", "left"
        )
        schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
        deduplicated = docs_with_spans.mapInArrow(_remove_spans, schema)
        return deduplicated.withColumn(
            "text", F.make_valid_utf8(F.col("kept").cast("string"))
        )

    def _segments(
        self, passages: DataFrame, n_bytes: int, anchor_bytes: int, bin_bytes: int
    ) -> DataFrame:
        """Return the segments of ``passages`` whose windows may repeat, bucketed by ``home``."""
        window = self._min_bytes
        sources = passages.selectExpr("doc_id", "bigint(start) AS origin", "content")
        postings = find_duplicate_keys(
            sources,
            partial(_anchor_postings, window, anchor_bytes),
            ["doc_id", "start", "n_windows", "origin"],
            2 * n_bytes / (window - anchor_bytes + 2),
        )
        bucket_key = F.xxhash64(
            "first_doc_id", F.floor(F.col("first_start") / bin_bytes)
        )
        end = F.col("start") + F.col("n_windows")
        postings = postings.withColumns({"end": end, "home": bucket_key})

        window_spec = Window.partitionBy("doc_id", "origin").orderBy("start")
        is_continuation = (F.lag("end").over(window_spec) == F.col("start")) & (
            F.lag("home").over(window_spec) == F.col("home")
        )
        merged_ranges = (
            postings.withColumn("opens", F.when(is_continuation, 0).otherwise(1))
            .withColumn("stretch", F.sum("opens").over(window_spec))
            .groupBy("doc_id", "origin", "stretch", "home")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        # Only periodic text maps more consecutive windows than this to a single offset bin.
        max_windows = 32 * bin_bytes
        starts = F.sequence(
            "start", F.col("end") - 1, F.lit(max_windows).cast("bigint")
        )
        length = F.least(F.col("end") - F.col("start"), F.lit(max_windows)) + window - 1
        segment_bounds = (
            merged_ranges.withColumn("start", F.explode(starts))
            .groupBy("doc_id", "origin")
            .agg(
                F.collect_list(
                    F.struct("home", "start", length.alias("n_bytes"))
                ).alias("cuts")
            )
        )
        segments = sources.join(
            store(segment_bounds, "cuts").hint("shuffle_hash"), ["doc_id", "origin"]
        )
        segments = segments.select("doc_id", "origin", "content", F.inline("cuts"))
        content = F.col("content").substr(
            F.col("start") - F.col("origin") + 1, F.col("n_bytes")
        )
        return store(segments.withColumn("content", content).drop("origin"), "segments")

    def _per_shard(
        self, scan_fn: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        n_tasks = task_count(self._distinct.sparkSession)
        n_shards = max(compute_num_partitions(self._n_bytes, SHARD_BYTES), 4 * n_tasks)
        shards = self._distinct.withColumn("shard", F.pmod("home", F.lit(n_shards)))
        min_bytes = self._min_bytes
        return shards.groupBy("shard").applyInArrow(
            lambda shard: scan_fn(min_bytes, shard), schema
        )


def _content_digest() -> Column:
    return F.unhex(F.sha2("content", 256))


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct segment's first occurrence with ``n_copies``, and the bucket sizes."""
    first = F.min(F.struct("doc_id", "start")).alias("first")
    distinct = segments.groupBy("home", "content").agg(
        first, F.count("*").alias("n_copies")
    )
    n_bytes = F.octet_length("content").alias("n_bytes")
    distinct = distinct.select("home", "content", n_bytes, "n_copies", "first.*")
    distinct = store(distinct, "distinct-segments")
    bucket_sizes = distinct.groupBy("home").agg(
        F.sum("n_bytes").alias("distinct_bytes"),
        F.sum(F.col("n_bytes") * F.col("n_copies")).alias("all_bytes"),
    )
    return distinct.withColumn("digest", _content_digest()), store(
        bucket_sizes, "homes"
    )


def _anchor_postings(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one posting per run of consecutive windows that select the same anchor occurrence."""
    for batch in split_batches(
        _split_overlapping_chunks(batches, window - 1), "content", _ANCHOR_BLOCK_BYTES
    ):
        block = TextBlock(batch["content"])
        if len(block.data) <= window:
            continue
        anchor_hashes, anchor_at_start = _select_anchors(block, anchor_bytes, window)
        if anchor_bytes == window:
            # All phases of periodic text must share an anchor, or it fragments into single windows.
            is_periodic = _is_periodic(block.data, window, window // 2)
            short_hashes, short_at_start = _select_anchors(
                block, ceil(window / 2), window
            )
            anchor_hashes = np.where(is_periodic, short_hashes, anchor_hashes)
            anchor_at_start = short_at_start | ~is_periodic

        is_boundary = np.ones(len(block.data), bool)
        is_boundary[1 : len(anchor_hashes)] = anchor_at_start[:-1] | (
            anchor_hashes[1:] != anchor_hashes[:-1]
        )
        start_limits = np.maximum(block.offsets[1:] - window, block.offsets[:-1])
        is_boundary[block.offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(block.offsets, boundaries, "right") - 1
        valid_runs = np.flatnonzero(boundaries < start_limits[row_indices])
        starts = boundaries[valid_runs]
        row_indices = row_indices[valid_runs]
        yield {
            "key": mix64(anchor_hashes[starts]),
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "start": batch["start"].to_numpy()[row_indices]
            + starts
            - block.offsets[row_indices],
            "n_windows": boundaries[valid_runs + 1] - starts,
            "origin": batch["origin"].to_numpy()[row_indices],
        }


def _select_anchors(
    block: TextBlock, anchor_bytes: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and whether the window starts with that anchor."""
    prefix_bytes = min(anchor_bytes, 8)
    hashes = block.eight_bytes() << np.uint64(64 - 8 * prefix_bytes)
    hashes = _mix_hashes(
        _extend_window_aggregate(
            hashes, prefix_bytes, anchor_bytes, lambda a, b: _mix_hashes(a) + b
        )
    )
    min_hashes = _extend_window_aggregate(
        hashes, 1, window - anchor_bytes + 1, np.minimum
    )
    min_hashes = min_hashes[: len(block.data) - window + 1]
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _is_periodic(data: np.ndarray, window: int, max_period: int) -> np.ndarray:
    """Return a mask of the windows that have a period of at most ``max_period`` bytes."""
    mask = np.zeros(len(data) - window + 1, bool)
    for period in range(1, max_period + 1):
        mask |= _extend_window_aggregate(
            data[:-period] == data[period:], 1, window - period, np.logical_and
        )
    return mask


def _split_overlapping_chunks(
    batches: Iterable[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split content into overlapping chunks with a ``start``; each window is in exactly one."""
    for batch in split_batches(batches, "content"):
        contents = batch["content"].to_pylist()
        row_indices, chunk_indices = expand_group_indices(
            np.array([len(content) // _CHUNK_BYTES + 1 for content in contents])
        )
        offsets = chunk_indices * _CHUNK_BYTES
        chunks = [
            contents[row][offset : offset + _CHUNK_BYTES + overlap]
            for row, offset in zip(row_indices, offsets)
        ]
        metadata = batch.drop_columns("content").take(row_indices)
        metadata = metadata.append_column(
            "start", pa.array(metadata["origin"].to_numpy() + offsets)
        )
        yield metadata.append_column("content", pa.array(chunks, pa.binary()))


def _extend_window_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * GOLDEN_RATIO_64


def _sort_by_corpus_position(shard: pa.Table) -> pa.Table:
    """Sort segments so that positions in the suffix array's text follow corpus order."""
    return shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _find_shard_spans(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Find the spans covered by later occurrences of repeats in each segment's first copy."""
    shard = _sort_by_corpus_position(shard)
    suffix_array = SuffixArray(shard["content"].combine_chunks())
    span_ends = np.zeros(suffix_array.offsets[-1], np.int64)
    for repeat in suffix_array.maximal_repeats(min_bytes):
        for position in sorted(repeat.heads)[1:]:
            span_ends[position] = position + repeat.length
    is_covered = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    list_offsets = np.searchsorted(boundaries[::2], suffix_array.offsets)
    boundaries += np.repeat(
        shard["start"].to_numpy() - suffix_array.offsets[:-1], 2 * np.diff(list_offsets)
    )
    ranges = pa.StructArray.from_arrays(
        [boundaries[::2], boundaries[1::2]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(list_offsets.astype(np.int32), ranges)
    return shard.select(["doc_id", "start"]).append_column("spans", spans)


def _find_shard_repeats(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Return each occurrence of each maximal repeat as a segment digest and relative offset."""
    shard = _sort_by_corpus_position(shard)
    contents = shard["content"].combine_chunks()
    # Add a second copy of each duplicated segment so the segment itself is detected as a repeat.
    duplicates = contents.filter(shard["n_copies"].to_numpy() > 1)
    suffix_array = SuffixArray(pa.concat_arrays([contents, duplicates]))
    repeats = [repeat[:3] for repeat in suffix_array.maximal_repeats(min_bytes)]
    lengths, low, high = np.array(repeats, np.int64).reshape(-1, 3).T
    repeat_indices, occurrence_indices = expand_group_indices(high - low)
    positions = suffix_array.suffixes[low[repeat_indices] + occurrence_indices]
    first_positions = np.minimum.reduceat(
        positions, np.flatnonzero(occurrence_indices == 0)
    )[repeat_indices]
    is_original = positions < suffix_array.offsets[len(contents)]
    repeat_indices = repeat_indices[is_original]
    positions = positions[is_original]
    first_positions = first_positions[is_original]
    segment_indices, first_segment_indices = (
        np.searchsorted(suffix_array.offsets, [positions, first_positions], "right") - 1
    )
    return pa.table(
        {
            "first_doc_id": shard["doc_id"].take(first_segment_indices),
            "first_start": shard["start"].to_numpy()[first_segment_indices]
            + first_positions
            - suffix_array.offsets[first_segment_indices],
            "n_bytes": lengths[repeat_indices],
            "digest": shard["digest"].take(segment_indices),
            "shift": positions - suffix_array.offsets[segment_indices],
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content", 1 << 22):
        contents = batch["content"].to_pylist()
        removed_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "removed": pa.array(removed_spans, _ARROW_SPANS_TYPE),
                "kept": pa.array(
                    map(_bytes_outside_spans, contents, removed_spans), pa.binary()
                ),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _bytes_outside_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
