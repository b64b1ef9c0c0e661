"""Read and write Parquet tables, including the ``<name>.parquet`` inputs in the data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators.frames import empty_frame
from tonegauge.schemas import INPUT_TABLES
from tonegauge.sources import files

# Default limit on the bytes a stream reads per micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20
BATCH_BYTES_SETTING = "spark.tonegauge.batchBytes"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a streaming job processes per committed batch."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return parquet_scan(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), INPUT_TABLES[name], split_backlog
    )


def parquet_scan(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing ``schema`` avoids a schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def scan_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if files.exists(spark, path):
        return parquet_scan(spark, path, schema)
    return empty_frame(spark, schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, split_backlog: bool = True
) -> DataFrame:
    """Stream a Parquet file, or the existing and new files in a folder.

    Files written together have no guaranteed order. Disable ``split_backlog`` for a
    ``SequenceJob``, which must see all pending files and splits them into batches by ``seq``.
    """
    reader = spark.readStream.schema(schema)
    if split_backlog:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    if files.is_file(spark, path):
        # The file source accepts a single file only when its path is a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, emptied: Iterable = ()
) -> None:
    """Truncate the partitions in ``emptied``, overwrite those in ``df``, and keep the rest."""
    spark = df.sparkSession
    stale_partitions = {f"{column}={value}" for value in emptied}.intersection(
        files.list_dir(spark, path)
    )
    for partition in stale_partitions:
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{partition}")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
