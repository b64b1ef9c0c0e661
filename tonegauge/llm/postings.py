"""Find duplicate keys among postings, which can outnumber the words in a corpus.

A posting is a 64-bit key plus a location: a few integer columns, starting with ``doc_id``. As Spark
rows, postings would be several times larger than the corpus, so each task sorts them in chunks and
shuffles one packed row per chunk and key range.

To avoid skew, a key that is hot within a chunk sends one weighted posting (the leader) to its
range. Its other postings (the followers) go to arbitrary ranges with a group id, ``ticket``, which
is later used to copy the leader's result to them. Regardless of a key's frequency, its range
receives only a few of its postings per chunk, and each group has a bounded size.

Only the range and 32 additional bits of each key are shuffled, so about one key in two thousand
collides with another. Callers use the result to generate candidates, never to test equality.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.llm.arrays import mix64, runs
from tonegauge.llm.corpus import compute_num_partitions, store
from tonegauge.operators.frames import task_count

# Number of postings a task sorts at a time, on either side of the shuffle.
CHUNK_POSTINGS = 1 << 20
HOT_KEY_THRESHOLD = 16
MAX_HOT_KEY_POSTINGS = 2048

_MIN_POSTINGS_PER_TASK = 1 << 13

Columns = dict[str, np.ndarray]


def find_duplicate_keys(
    df: DataFrame,
    extract_postings: Callable[[Iterable[pa.RecordBatch]], Iterator[Columns]],
    location_cols: Sequence[str],
    n_postings: float,
) -> DataFrame:
    """Return the locations of keys that have at least two postings.

    ``extract_postings`` converts batches of ``df`` into arrays for ``key`` and ``location_cols``.
    The row order of ``df`` must be deterministic across task retries. ``n_postings`` is an estimate
    used to size the key ranges. Each output row has the location, the key's ``n_postings``, its
    minimum location as ``first_<column>``, and ``n_keys``, the number of keys sharing these values.
    """
    n_tasks = min(
        task_count(df.sparkSession),
        compute_num_partitions(n_postings, _MIN_POSTINGS_PER_TASK),
    )
    n_ranges = n_tasks * compute_num_partitions(n_postings / n_tasks, CHUNK_POSTINGS)
    stat_cols = ["n_postings", *(f"first_{name}" for name in location_cols)]
    schema = ", ".join(
        f"{col} bigint" for col in (*location_cols, "ticket", *stat_cols, "n_keys")
    )

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(extract_postings(batches)):
            yield _pack_by_range(chunk, location_cols, n_ranges)

    def reduce_range(packed: pa.Table) -> pa.Table:
        return pa.table(
            _reduce_key_range(packed["postings"].to_pylist(), location_cols)
        )

    packed = df.mapInArrow(pack_postings, "key_range int, postings binary")
    # Assign ranges round-robin; hash partitioning so few large ranges would skew the tasks.
    packed = packed.repartitionById(n_tasks, "key_range")
    reduced_df = store(
        packed.groupBy("key_range").applyInArrow(reduce_range, schema), "postings"
    )
    group_window = Window.partitionBy("ticket")
    leader_stats = {
        name: F.max(F.when(F.col("n_postings") > 0, F.col(name))) for name in stat_cols
    }
    hot_df = reduced_df.filter("ticket != 0")
    hot_df = hot_df.withColumns(
        {col: agg.over(group_window) for col, agg in leader_stats.items()}
    )
    return reduced_df.filter("ticket = 0").unionByName(hot_df).drop("ticket")


def _iter_chunks(parts: Iterable[Columns]) -> Iterator[Columns]:
    pending, size = [], 0
    for part in parts:
        pending.append(part)
        size += len(part["key"])
        if size >= CHUNK_POSTINGS:
            yield _concat_columns(pending)
            pending, size = [], 0
    if size:
        yield _concat_columns(pending)


def _concat_columns(parts: list[Columns]) -> Columns:
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _pack_by_range(
    chunk: Columns, location_cols: Sequence[str], n_ranges: int
) -> pa.RecordBatch:
    order = np.argsort(chunk["key"])
    keys = chunk["key"][order]
    ranges = ((keys >> 32) * np.uint64(n_ranges)) >> 32
    weights = np.ones(len(keys), np.int64)
    group_ids = np.zeros(len(keys), np.uint64)

    starts, lengths = runs(keys, np.arange(len(keys)) // MAX_HOT_KEY_POSTINGS)
    hot_runs = lengths >= HOT_KEY_THRESHOLD
    is_hot = np.repeat(hot_runs, lengths)
    leaders = starts[hot_runs]
    group_sizes = lengths[hot_runs]
    # Use each group's minimum location as its leader, so the key's overall minimum is a leader.
    members = order[is_hot]
    order[is_hot] = members[
        np.lexsort([chunk[c][members] for c in (*location_cols[::-1], "key")])
    ]
    leader_hashes = keys[leaders]
    for name in location_cols:
        leader_hashes = mix64(
            leader_hashes + chunk[name][order[leaders]].astype(np.uint64)
        )
    group_ids[is_hot] = np.repeat(leader_hashes | np.uint64(1), group_sizes)
    weights[is_hot] = 0
    weights[leaders] = group_sizes
    followers = np.flatnonzero(weights == 0)
    ranges[followers] = (np.arange(len(followers)) + int(keys[0]) % n_ranges) % n_ranges

    range_order = np.argsort(ranges, kind="stable")
    order = order[range_order]
    records = np.empty(len(keys), _posting_dtype(location_cols))
    for name, values in (("key", keys), ("weight", weights), ("ticket", group_ids)):
        records[name] = values[range_order]
    for name in location_cols:
        records[name] = chunk[name][order]
    ranges = ranges[range_order]
    starts, _ = runs(ranges)
    # Transpose the record bytes so that the constant high bytes compress well in the shuffle.
    parts = np.split(records.view(np.uint8).reshape(len(records), -1), starts[1:])
    packed = pa.array([part.tobytes("F") for part in parts], pa.binary())
    return pa.record_batch(
        {"key_range": ranges[starts].astype(np.int32), "postings": packed}
    )


def _reduce_key_range(packed: list[bytes], location_cols: Sequence[str]) -> Columns:
    dtype = _posting_dtype(location_cols)
    parts = [
        np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1).T for part in packed
    ]
    records = np.empty(sum(map(len, parts)), dtype)
    np.concatenate(parts, out=records.view(np.uint8).reshape(len(records), -1))

    weighted_indices = np.flatnonzero(records["weight"])
    weighted_indices = weighted_indices[np.argsort(records["key"][weighted_indices])]
    starts, lengths = runs(records["key"][weighted_indices])
    totals = np.add.reduceat(
        records["weight"][weighted_indices].astype(np.int64), starts
    )
    totals = np.repeat(totals, lengths)
    duplicates = weighted_indices[totals > 1]
    followers = np.flatnonzero(records["weight"] == 0)

    key_stats = {"n_postings": totals[totals > 1]}
    starts, lengths = runs(records["key"][duplicates])
    is_min = np.ones(len(duplicates), bool)
    for name in location_cols:
        values = np.where(is_min, records[name][duplicates], np.iinfo(np.int64).max)
        min_values = np.repeat(np.minimum.reduceat(values, starts), lengths)
        is_min &= values == min_values
        key_stats[f"first_{name}"] = min_values

    output_indices = np.concatenate([duplicates, followers])
    columns = {
        name: records[name][output_indices] for name in (*location_cols, "ticket")
    }
    columns |= {
        name: np.pad(values, (0, len(followers))) for name, values in key_stats.items()
    }
    return _count_by_row(columns)


def _count_by_row(columns: Columns) -> Columns:
    order = np.lexsort(list(columns.values())[::-1])
    starts, lengths = runs(*(values[order] for values in columns.values()))
    return {name: values[order[starts]] for name, values in columns.items()} | {
        "n_keys": lengths
    }


def _posting_dtype(location_cols: Sequence[str]) -> np.dtype:
    int64_fields = [(name, "<i8") for name in ("ticket", *location_cols)]
    return np.dtype([("key", "<u4"), ("weight", "<u4"), *int64_fields])
