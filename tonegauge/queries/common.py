"""The inputs that many queries share, and the declaration of a query's output."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.errors import ModelNotFound, SingleClassError
from tonegauge.operators.frames import empty_frame, repartition_small_scan
from tonegauge.operators.layers import rated_corpus
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.session import new_scratch_dir
from tonegauge.sources.csv_files import unpack_deliveries
from tonegauge.sources.event_log import FolderLog
from tonegauge.sources.lakehouse import Lakehouse
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.tables import read_table, table_path, write_table

Query = Callable[[SparkSession, str], DataFrame]

log = logging.getLogger(__name__)


def returns(schema: str) -> Callable[[Query], Query]:
    """Declare a query's columns. If it needs a model and there is none, it has no rows."""
    names = [field.split()[0] for field in schema.split(",")]

    def declare(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(*names)
            except (ModelNotFound, SingleClassError) as cause:
                log.warning("%s has no rows: %s", query.__name__, cause)
                return empty_frame(spark, schema)

        run.output_schema = schema
        return run

    return declare


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated comments as delivered."""
    return read_table(spark, data_dir, "raw_comments")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validly scored text once, with its greatest toxicity."""
    return rated_corpus(bronze(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed comment events."""
    return read_table(spark, data_dir, "comment_events")


def live_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events that have a message, ready for text work."""
    return repartition_small_scan(events(spark, data_dir), "seq").filter(
        F.col("message").isNotNull()
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction service's request log."""
    return read_table(spark, data_dir, "api_requests")


def event_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """The log of raw JSON events."""
    return FolderLog(spark, table_path(data_dir, "topic_records"))


def load_production_model(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    """The registry's production model."""
    return ModelRegistry.at(spark, data_dir).model_read()


def create_delivery_dir(spark: SparkSession, data_dir: str) -> str:
    """A fresh folder that holds the archived deliveries as CSV files."""
    folder = new_scratch_dir(spark, "deliveries")
    unpack_deliveries(read_table(spark, data_dir, "csv_records"), folder)
    return folder


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived deliveries of the review tools, each record with the header of its file."""
    return read_table(spark, data_dir, "review_records").withColumnRenamed(
        "review_no", "record_no"
    )


def create_empty_lakehouse(spark: SparkSession) -> Lakehouse:
    """Empty layers."""
    return Lakehouse(spark, new_scratch_dir(spark, "lakehouse"))


def create_empty_registry(spark: SparkSession) -> ModelRegistry:
    """A registry without versions."""
    return ModelRegistry.at(spark, new_scratch_dir(spark, "registry"))


def write_and_read_back(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh table and read back."""
    return write_table(rows, new_scratch_dir(rows.sparkSession, name))
