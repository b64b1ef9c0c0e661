"""Read and write CSV deliveries of rated comments.

A delivery folder contains files with a header, either directly or in ``load_date=YYYY-MM-DD``
subfolders. The header and line separator are detected per file, so layouts may differ and line
breaks within a field are preserved. Quoted line breaks make a file unsplittable, so a large
delivery should be split into many files.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tonegauge.errors import TonegaugeError
from tonegauge.operators.frames import empty_frame, task_count, union_all
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.schemas import RAW_COMMENTS
from tonegauge.sources import files

# Whole-field values read as null. These are the defaults of pandas, which produces the exports.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
MIN_FILE_BYTES = 1 << 20
MAX_FILE_BYTES = 128 << 20

# Quotes are escaped by doubling; without the last option the parser drops a NUL before a quote.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Spark's cast alone would also accept '1d', '0x1p3' and 'infinity' as numbers.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_FIRST_LINE_PATTERN = re.compile(rb"([^\r\n]*)(\r\n|\n|\r)?")
_LOAD_DATE_PATTERN = re.compile(r"/load_date=(\d{4}-\d\d-\d\d)(?=/)")
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HEADER_READER_THREADS = 32


class _CsvLayout(NamedTuple):
    names: tuple[str, ...]
    line_end: str


def scan_csv(
    spark: SparkSession, path: str, keep_extra: bool = False, dated: bool = False
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as typed rows; see ``read_csv_files``."""
    return read_csv_files(spark, list_csv_files(spark, path), keep_extra, dated)


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files at ``path``, which may be a folder or a single file."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return sorted(map(unquote, listing_df.inputFiles()))


def stream_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of existing and new files, for a ``DeliveryJob``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    return (
        reader.option("recursiveFileLookup", True).load(path).select("path", "length")
    )


def load_date_of(path: str) -> date:
    """Parse the ``load_date`` partition value from a file path."""
    if not (matches := _LOAD_DATE_PATTERN.findall(path)):
        raise TonegaugeError(f"{path} is not in a load_date=YYYY-MM-DD folder")
    return date.fromisoformat(matches[-1])


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    keep_extra: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Read CSV files into the ``RAW_COMMENTS`` schema, matching columns by case-insensitive name.

    Null markers, missing fields, missing columns and invalid numbers become null; a file without
    ``comment_text`` fails the job. ``keep_extra`` adds all other columns as strings, and ``dated``
    adds ``load_date``. Only the headers are read eagerly, to group the files by layout.
    """
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        layouts = list(pool.map(lambda path: _detect_layout(spark, path), paths))
    paths_by_layout = defaultdict(list)
    for path, layout in zip(paths, layouts):
        if dated:
            load_date_of(path)
        if layout is not None:
            paths_by_layout[layout].append(path)
    empty_df = empty_frame(
        spark, f"{RAW_COMMENTS}, load_date date" if dated else RAW_COMMENTS
    )
    df = union_all(
        [
            empty_df,
            *(
                _read_with_layout(spark, *group, dated)
                for group in paths_by_layout.items()
            ),
        ]
    )
    return df if keep_extra else df.select(*empty_df.columns)


def unpack_deliveries(
    records_df: DataFrame, folder: str, file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Append archived ``(record_no, load_date, csv_text)`` records as date-partitioned CSV files.

    Records without a ``csv_header`` use the ``RAW_COMMENTS`` header. Each load date and header
    is split into one file per task if there is enough data, and into more files if they would
    otherwise exceed ``file_bytes``.
    """
    default_header = F.lit(",".join(StructType.fromDDL(RAW_COMMENTS).names))
    header = (
        F.coalesce("csv_header", default_header)
        if "csv_header" in records_df.columns
        else default_header
    )
    records_df = records_df.withColumn("csv_header", header)
    group_keys = ["load_date", "csv_header"]
    n_tasks = task_count(records_df.sparkSession)
    total_bytes = F.sum(F.octet_length("csv_text") + 1)
    parallelism = F.least(F.ceil(total_bytes / MIN_FILE_BYTES), F.lit(n_tasks))
    n_files = F.greatest(parallelism, F.ceil(total_bytes / file_bytes))
    file_counts_df = broadcast_if_small(
        records_df.groupBy(*group_keys).agg(n_files.alias("n_files"))
    )
    headers_df = file_counts_df.select(
        *group_keys,
        F.explode(F.sequence(F.lit(0), F.col("n_files") - 1)).alias("part"),
        F.col("csv_header").alias("line"),
    )
    lines_df = records_df.join(file_counts_df, group_keys).select(
        *group_keys,
        F.pmod(F.xxhash64("record_no"), "n_files").alias("part"),
        "record_no",
        # CSV readers skip blank lines, so a record with a single empty field must be quoted.
        F.when(F.col("csv_text") == "", '""')
        .otherwise(F.col("csv_text"))
        .alias("line"),
    )
    (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumn("part", F.xxhash64("csv_header", "part"))
        .repartition(n_tasks, "load_date", "part")
        .sortWithinPartitions("load_date", "part", F.asc_nulls_first("record_no"))
        .drop("record_no", "csv_header")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("load_date", "part")
        .text(folder)
    )


def _detect_layout(spark: SparkSession, path: str) -> _CsvLayout | None:
    """Detect a file's column names and line separator, or return None if it is empty."""
    n_bytes = 1 << 10
    while (
        line := _FIRST_LINE_PATTERN.match(files.head(spark, path, n_bytes))
    ).end() == n_bytes:
        n_bytes *= 16
    if not line[0]:
        return None
    header = next(csv.reader([line[1].decode("utf-8-sig", "replace")]))
    names = tuple(name.strip().lower() for name in header)
    if "comment_text" not in names or len(set(names)) < len(names):
        raise TonegaugeError(
            f"the header of {path} lacks comment_text or repeats a name"
        )
    return _CsvLayout(names, (line[2] or b"\n").decode())


def _read_with_layout(
    spark: SparkSession, layout: _CsvLayout, paths: list[str], dated: bool
) -> DataFrame:
    types = {field.name: field.dataType for field in StructType.fromDDL(RAW_COMMENTS)}
    columns = {
        name
        or f"unnamed_{index}": _cast_column(
            F.col(f"field_{index}"), types.get(name, StringType())
        )
        for index, name in enumerate(layout.names)
    }
    if dated:
        path_suffix = F.substring_index("_metadata.file_path", "/load_date=", -1)
        columns["load_date"] = path_suffix.substr(1, 10).cast("date")
    string_schema = ", ".join(
        f"field_{index} string" for index in range(len(layout.names))
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, lineSep=layout.line_end
    )
    df = reader.csv(
        [files.escape_glob(path) for path in paths], recursiveFileLookup=True
    )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _cast_column(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NumericType):
        return F.when(~text.isin(*NULL_MARKERS), text)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        # pandas exports integers as floats ('4.0') when the column contains nulls.
        as_double = text.try_cast("double")
        value = F.coalesce(
            value, F.when(as_double == F.rint(as_double), as_double.try_cast(data_type))
        )
    return F.when(text.rlike(_NUMBER_PATTERN), value)
