"""Reproducible stratified splits that preserve exact class proportions."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.operators.frames import literal_frame
from tonegauge.operators.ordering import hash_slices, with_running_aggregates

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

SEED = 42
# Test gets 20% of each class and validation 20% of the remainder: 64/16/20 overall.
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
HELD_OUT_SHARE = TEST_SHARE + (1 - TEST_SHARE) * VALIDATION_SHARE

_SPLIT_BOUNDARY_SCHEMA = (
    "labelling int, label int, slice bigint, place int, split string"
)


def shuffle_key(key: str, seed: int = SEED) -> Column:
    """Return a seeded hex hash of ``key`` for sorting rows in a reproducible random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratify(
    df: DataFrame, labels: Sequence[Column], key: str = "comment_id", seed: int = SEED
) -> DataFrame:
    """Rank rows in random order within their class, for several binary label columns at once.

    Adds ``row_no``, a consecutive 0-based index, and one ``stratum_<i>`` struct per label column
    with ``label``, ``place`` (0-based rank within the class) and ``size`` (class row count).
    """
    positives = {f"_positives_{i}": label for i, label in enumerate(labels)}
    ranked_df = with_running_aggregates(
        df.withColumn("_shuffle", shuffle_key(key, seed)),
        order=["_shuffle", key],
        slices=hash_slices(df.sparkSession, "_shuffle"),
        sums={"row_no": F.lit(1), **positives},
        exclusive=True,
    )

    def count_in_class(label: Column, positives_col: str, total_col: str) -> Column:
        return F.when(label == 1, F.col(positives_col)).otherwise(
            F.col(total_col) - F.col(positives_col)
        )

    strata = [
        F.struct(
            label.alias("label"),
            count_in_class(label, name, "row_no").alias("place"),
            count_in_class(label, f"{name}_total", "row_no_total").alias("size"),
        ).alias(f"stratum_{i}")
        for i, (name, label) in enumerate(positives.items())
    ]
    return ranked_df.select(*df.columns, "row_no", *strata)


def split_columns(
    df: DataFrame, labels: Sequence[Column], hash_col: str
) -> list[Column]:
    """Return a stratified split expression for each binary label column of a materialized ``df``.

    ``hash_col`` holds the ``shuffle_key``. The result matches ranking by that hash but avoids a
    full shuffle: row counts per hash slice locate each split boundary, only the boundary slices
    are ranked, and the boundary hashes are inlined as literals.
    """
    labelled_df = df.select(
        F.posexplode(F.array(*labels)).alias("labelling", "label"),
        hash_slices(df.sparkSession, hash_col).alias("slice"),
        hash_col,
    )
    slice_keys = ["labelling", "label", "slice"]
    counts_by_class = defaultdict(list)
    for label_index, label, slice_id, n_rows in sorted(
        labelled_df.groupBy(*slice_keys).count().collect()
    ):
        counts_by_class[label_index, label].append((slice_id, n_rows))
    boundaries = [
        (*class_key, *boundary, split)
        for class_key, slice_counts in counts_by_class.items()
        for split, fraction in ((TEST, TEST_SHARE), (VALIDATION, HELD_OUT_SHARE))
        if (boundary := _find_split_boundary(slice_counts, fraction))
    ]
    boundaries_df = F.broadcast(
        literal_frame(df.sparkSession, boundaries, _SPLIT_BOUNDARY_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy(*slice_keys).orderBy(hash_col))
    ranked_df = labelled_df.join(boundaries_df, slice_keys, "left_semi").withColumn(
        "place", rank
    )
    boundary_hashes = {
        (row.labelling, row.label, row.split): row[hash_col]
        for row in ranked_df.join(boundaries_df, [*slice_keys, "place"]).collect()
    }

    def is_within_boundary(label_index: int, split: str) -> Column:
        limits = [
            F.lit(boundary_hashes.get((label_index, label, split), ""))
            for label in (0, 1)
        ]
        return F.col(hash_col) <= F.when(labels[label_index] == 1, limits[1]).otherwise(
            limits[0]
        )

    return [
        F.when(is_within_boundary(i, TEST), TEST)
        .when(is_within_boundary(i, VALIDATION), VALIDATION)
        .otherwise(TRAIN)
        for i in range(len(labels))
    ]


def stratum(label_index: int = 0) -> Column:
    """Return the struct column that ``stratify`` added for the given label index."""
    return F.col(f"stratum_{label_index}")


def split_name(
    stratum_col: Column,
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
) -> Column:
    """Assign a row to a split by its stratum. Split boundaries round to the nearest integer."""
    held_out_share = test_share + (1 - test_share) * validation_share
    return (
        F.when(stratum_col["place"] < _split_size(stratum_col, test_share), TEST)
        .when(
            stratum_col["place"] < _split_size(stratum_col, held_out_share), VALIDATION
        )
        .otherwise(TRAIN)
    )


def train_position(stratum_col: Column) -> Column:
    """Return a row's relative position within its class's train split, in (0, 1]."""
    n_train = stratum_col["size"] - _split_size(stratum_col, HELD_OUT_SHARE)
    return (stratum_col["size"] - stratum_col["place"]) / n_train


def fold_no(stratum_col: Column, n_folds: int) -> Column:
    """Assign cross-validation folds round-robin within each class."""
    return (stratum_col["place"] % n_folds).cast("int")


def stratified_split(
    df: DataFrame,
    label: Column,
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``row_no``, ``label`` and ``split_name`` to a DataFrame keyed by ``comment_id``."""
    return stratify(df, [label], seed=seed).select(
        *df.columns,
        "row_no",
        stratum()["label"].alias("label"),
        split_name(stratum(), test_share, validation_share).alias("split_name"),
    )


def stable_split_name(key: str = "comment_id") -> Column:
    """Assign splits by hash alone. Sizes are approximate, but new data never reassigns a row."""

    def is_within_fraction(fraction: float) -> Column:
        return shuffle_key(key) < format(int(fraction * 16**8), "08x")

    held_out = F.when(is_within_fraction(TEST_SHARE), TEST).when(
        is_within_fraction(HELD_OUT_SHARE), VALIDATION
    )
    return held_out.otherwise(TRAIN)


def _split_size(stratum_col: Column, fraction: float) -> Column:
    return F.floor(stratum_col["size"] * fraction + 0.5)


def _find_split_boundary(
    slice_counts: Sequence[tuple[int, int]], fraction: float
) -> tuple[int, int] | None:
    """Return the slice ID and 1-based rank in it of a split's last row, or ``None`` if empty."""
    remaining = math.floor(sum(n_rows for _, n_rows in slice_counts) * fraction + 0.5)
    for slice_id, n_rows in slice_counts:
        if 0 < remaining <= n_rows:
            return slice_id, remaining
        remaining -= n_rows
    return None
