"""Declarative data quality checks that run on the full table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tonegauge.errors import ValidationError
from tonegauge.functions.metrics import total
from tonegauge.functions.text import digest
from tonegauge.operators.frames import union_all
from tonegauge.schemas import SCORES, SUBTYPES


@dataclass(frozen=True)
class Expectation:
    """A data quality check on a single column."""

    kind: str
    column: str


def expect_column_exists(column: str) -> Expectation:
    """Expect the column to exist in the table."""
    return Expectation("column_exists", column)


def expect_not_null(column: str) -> Expectation:
    """Expect no null values. NaN and empty strings do not count as null."""
    return Expectation("not_null", column)


def expect_non_negative(column: str) -> Expectation:
    """Expect no negative or NaN values. Nulls are ignored."""
    return Expectation("non_negative", column)


def expect_unique(column: str) -> Expectation:
    """Expect unique values. Every row with a duplicated value is unexpected; nulls are ignored."""
    return Expectation("unique", column)


SILVER_SUITE = (
    *map(expect_column_exists, ("comment_text", *SUBTYPES)),
    expect_not_null("comment_text"),
    expect_unique("comment_text"),
)

BRONZE_SUITE = (
    *map(expect_not_null, ("comment_text", *SCORES)),
    *map(expect_non_negative, SCORES),
    *map(expect_unique, ("row_id", "comment_text")),
)

_ROW_FAILURE_PREDICATES = {
    "not_null": lambda value: value.isNull(),
    "non_negative": lambda value: (value < 0) | F.isnan(value),
}


def validate_suite(
    df: DataFrame, suite: Sequence[Expectation], groups: DataFrame | None = None
) -> DataFrame:
    """Validate ``df`` and return one report row per expectation. Checks on missing columns fail.

    All row-level checks share one scan, and each uniqueness check adds one shuffle of hashes. With
    ``groups``, a DataFrame of grouping keys, each group gets its own report, even if it is empty.
    """
    by = [] if groups is None else groups.columns
    failure_cols = {
        check: f"faults_{i}"
        for i, check in enumerate(suite)
        if check.kind != "column_exists" and check.column in df.columns
    }
    row_failure_counts = [
        F.count_if(_ROW_FAILURE_PREDICATES[check.kind](F.col(check.column))).alias(name)
        for check, name in failure_cols.items()
        if check.kind != "unique"
    ]
    partial_counts = [
        df.groupBy(*by).agg(F.count("*").alias("n_rows"), *row_failure_counts)
    ]
    partial_counts += [
        _count_duplicate_rows(df, check.column, by).withColumnRenamed(
            "n_repeated", name
        )
        for check, name in failure_cols.items()
        if check.kind == "unique"
    ]
    if groups is not None:
        partial_counts.append(groups)
    sums = [total(name).alias(name) for name in ("n_rows", *failure_cols.values())]
    counts = union_all(partial_counts).groupBy(*by).agg(*sums)

    results = [
        _expectation_result(check, failure_cols.get(check), df.columns)
        for check in suite
    ]
    return counts.select(*by, F.array(*results).alias("outcomes")).select(
        *by,
        F.inline("outcomes"),
        F.array_min("outcomes.success").alias("suite_success"),
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``ValidationError`` listing the failed checks, if there are any."""
    failed = (
        report.filter(~F.col("success")).select("expectation", "column_name").distinct()
    )
    names = sorted(f"{row.expectation}({row.column_name})" for row in failed.collect())
    if names:
        raise ValidationError(f"data validation failed: {', '.join(names)}")


def _count_duplicate_rows(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    is_string = isinstance(df.schema[column].dataType, StringType)
    value = digest(column) if is_string else F.col(column)
    counts = (
        df.filter(F.col(column).isNotNull()).groupBy(*by, value.alias("_value")).count()
    )
    return (
        counts.filter(F.col("count") > 1)
        .groupBy(*by)
        .agg(F.sum("count").alias("n_repeated"))
    )


def _expectation_result(
    check: Expectation, count_col: str | None, columns: Sequence[str]
) -> Column:
    if count_col is None:
        success = F.lit(check.column in columns)
        n_elements = n_unexpected = F.lit(None).cast("bigint")
    else:
        success = F.col(count_col) == 0
        n_elements = F.col("n_rows")
        n_unexpected = F.col(count_col)
    return F.struct(
        F.lit(check.kind).alias("expectation"),
        F.lit(check.column).alias("column_name"),
        success.alias("success"),
        n_elements.alias("element_count"),
        n_unexpected.alias("unexpected_count"),
    )
