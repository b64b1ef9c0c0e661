"""Queries that build, validate and analyze the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.plans import refinery
from tonegauge.plans.deliveries import (
    REFRESH_LOG_SCHEMA,
    IncrementalGold,
    publish_valid_loads,
    refresh_from_deliveries,
)
from tonegauge.queries.common import (
    bronze,
    corpus,
    create_delivery_dir,
    create_empty_lakehouse,
    returns,
)
from tonegauge.schemas import RAW_COMMENTS, SCORE_FIELDS
from tonegauge.session import new_scratch_dir
from tonegauge.sources.csv_files import scan_csv

_FEATURE_FIELDS = (
    "comment_length int, word_count int, uppercase_ratio double, exclamation_count int"
)
_GOLD_SCHEMA = (
    f"comment_id string, comment_text string, {_FEATURE_FIELDS}, toxicity double, "
    "feature_timestamp timestamp"
)

_TOXICITY_BANDS_SQL = """
    SELECT int(least(floor(s.toxicity * 10), 9)) AS band,
           count(*) AS n_comments,
           avg(g.comment_length) AS avg_length,
           avg(g.word_count) AS avg_words,
           avg(g.uppercase_ratio) AS avg_uppercase_ratio,
           avg(g.exclamation_count) AS avg_exclamations,
           avg(s.obscene) AS avg_obscene,
           avg(s.insult) AS avg_insult,
           avg(s.threat) AS avg_threat
    FROM (SELECT sha2(comment_text, 256) AS comment_id, * FROM silver.comments) s
    JOIN gold.comment_features g USING (comment_id)
    GROUP BY band
"""


@returns(RAW_COMMENTS)
def ingest_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into bronze with typed columns and no filtering."""
    return refinery.ingest(
        create_empty_lakehouse(spark), create_delivery_dir(spark, data_dir)
    )


@returns(f"comment_text string, {SCORE_FIELDS}")
def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``silver.comments`` with rows that have valid scores, deduplicated by text."""
    return refinery.build_silver(create_empty_lakehouse(spark), bronze(spark, data_dir))


@returns(
    "expectation string, column_name string, success boolean, element_count bigint, "
    "unexpected_count bigint, suite_success boolean"
)
def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, run its nine quality checks and return the stored report, even if any fail."""
    lakehouse = create_empty_lakehouse(spark)
    refinery.build_silver(lakehouse, bronze(spark, data_dir))
    return refinery.validate_silver(lakehouse)


@returns(_GOLD_SCHEMA)
def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and overwrite ``gold.comment_features`` with the derived text features."""
    lakehouse = create_empty_lakehouse(spark)
    refinery.build_silver(lakehouse, bronze(spark, data_dir))
    return refinery.build_gold(lakehouse)


@returns(f"{_GOLD_SCHEMA}, validated boolean")
def refine_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (bronze, silver, validation, gold) on the CSV deliveries."""
    return refinery.run_medallion_pipeline(
        create_empty_lakehouse(spark), create_delivery_dir(spark, data_dir)
    )


@returns(
    "expectation string, column_name string, element_count bigint, unexpected_count bigint, "
    "success boolean"
)
def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, negative and duplicate values in bronze before cleaning."""
    return refinery.validate_bronze(
        create_empty_lakehouse(spark), bronze(spark, data_dir)
    )


@returns("row_id bigint, comment_text string, failed_scores string, n_failed int")
def bronze_score_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected from silver, listing their invalid score columns."""
    return refinery.quarantine_rejects(
        create_empty_lakehouse(spark), bronze(spark, data_dir)
    )


@returns(
    "load_date date, n_records bigint, n_silver bigint, passed boolean, n_published bigint"
)
def gated_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery independently and publish features only for those that pass."""
    deliveries_df = scan_csv(spark, create_delivery_dir(spark, data_dir), dated=True)
    return publish_valid_loads(create_empty_lakehouse(spark), deliveries_df)


@returns(
    f"comment_id string, {_FEATURE_FIELDS}, toxicity double, last_load_date date, change_type string"
)
def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize gold from the corpus and upsert the deliveries one load at a time."""
    gold = IncrementalGold(spark, new_scratch_dir(spark, "gold"))
    gold.start(corpus(spark, data_dir))
    gold.apply(scan_csv(spark, create_delivery_dir(spark, data_dir), dated=True))
    return gold.read()


@returns(REFRESH_LOG_SCHEMA)
def refresh_layers_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver and gold from each valid delivery and log the state visible to readers."""
    return refresh_from_deliveries(
        create_empty_lakehouse(spark), create_delivery_dir(spark, data_dir)
    )


@returns(
    "band int, n_comments bigint, avg_length double, avg_words double, avg_uppercase_ratio double, "
    "avg_exclamations double, avg_obscene double, avg_insult double, avg_threat double"
)
def layer_sql_toxicity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver and gold in SQL and average features and subtype scores per toxicity band.

    Each band is 0.1 wide.
    """
    lakehouse = create_empty_lakehouse(spark)
    refinery.build_silver(lakehouse, bronze(spark, data_dir))
    refinery.build_gold(lakehouse)
    return lakehouse.layer_sql(_TOXICITY_BANDS_SQL)
