"""A model registry backed by three tables: versions, term weights and stage transitions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonegauge.errors import ModelNotFound
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.sources.tables import scan_or_empty, table_path

STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (STAGING, PRODUCTION, ARCHIVED)

SIGNATURE = {
    "inputs": "comment_text string",
    "outputs": "prediction int, probability double",
}

_VERSION_SCHEMA = (
    "model_version bigint, label_threshold double, log_prior_0 double, log_prior_1 double, "
    "signature string, origin string, run_id string, dataset_hash string, artifact string"
)
_STAGE_CHANGE_SCHEMA = "change_id bigint, model_version bigint, stage string"
_TERMS_SCHEMA = "model_version bigint, term string, idf double, log_theta_0 double, log_theta_1 double"


class Lineage(NamedTuple):
    """The run that registered a version, its training dataset hash, and its saved pipeline."""

    run_id: str | None = None
    dataset_hash: str | None = None
    artifact: str | None = None


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of one classifier's versions. Supports concurrent readers and a single writer.

    A version's stage is set by its latest transition. If several versions share a stage, lookups
    by stage return the highest version.
    """

    spark: SparkSession
    versions_path: str
    terms_path: str
    changes_path: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "ModelRegistry":
        """Open the registry in ``folder``, which does not need to exist yet."""
        table_names = ("model_versions", "model_terms", "stage_changes")
        return cls(spark, *(table_path(folder, name) for name in table_names))

    def versions(self) -> DataFrame:
        """Return one row per registered version."""
        schema = f"{_VERSION_SCHEMA}, registered_at timestamp"
        return scan_or_empty(self.spark, self.versions_path, schema)

    def terms(self) -> DataFrame:
        """Return the term weights, with one row per version and term."""
        return scan_or_empty(self.spark, self.terms_path, _TERMS_SCHEMA)

    def stage_changes(self) -> DataFrame:
        """Return one row per stage transition (promotion, demotion or archival)."""
        schema = f"{_STAGE_CHANGE_SCHEMA}, changed_at timestamp"
        return scan_or_empty(self.spark, self.changes_path, schema)

    def find(self, stage: str = PRODUCTION) -> NaiveBayesModel | None:
        """Return the latest model in ``stage``, or None if there is none."""
        history_df = self.versions().unionByName(
            self.stage_changes(), allowMissingColumns=True
        )
        current_df = history_df.groupBy("model_version").agg(
            F.max_by("stage", "change_id").alias("stage"),
            F.max("log_prior_0").alias("log_prior_0"),
            F.max("log_prior_1").alias("log_prior_1"),
        )
        row = (
            current_df.filter(F.col("stage") == stage)
            .orderBy(F.desc("model_version"))
            .first()
        )
        return None if row is None else self._models([row])[0]

    def model_read(self, stage: str = PRODUCTION) -> NaiveBayesModel:
        """Return the latest model in ``stage``; raise ``ModelNotFound`` if there is none."""
        model = self.find(stage)
        if model is None:
            raise ModelNotFound(
                f"no model version is in stage {stage!r} in {self.changes_path}"
            )
        return model

    def all_models(self) -> list[NaiveBayesModel]:
        """Return all models, oldest first. Priors are collected; weights stay in DataFrames."""
        return self._models(
            sorted(self.versions().collect(), key=lambda row: row.model_version)
        )

    def version_of(self, origin: str) -> int | None:
        """Return the version registered under ``origin``, if any."""
        return _get_max_value(
            self.versions().filter(F.col("origin") == origin), "model_version"
        )

    def model_write(
        self,
        model: NaiveBayesModel,
        label_threshold: float,
        origin: str | None = None,
        lineage: Lineage = Lineage(),
    ) -> int:
        """Register a model as a new version without a stage and return its version number.

        ``origin`` is an idempotency key that identifies the work that produced the model.
        The version row is written after the weights, so a partially written model is never visible.
        """
        if (
            origin is not None
            and (existing_version := self.version_of(origin)) is not None
        ):
            return existing_version
        version = (_get_max_value(self.versions(), "model_version") or 0) + 1
        model.terms.write.mode("overwrite").parquet(
            f"{self.terms_path}/model_version={version}"
        )
        priors = (model.log_prior_0, model.log_prior_1)
        row = (
            version,
            label_threshold,
            *priors,
            json.dumps(SIGNATURE),
            origin,
            *lineage,
        )
        self._append(self.versions_path, [row], _VERSION_SCHEMA, "registered_at")
        return version

    def load(self, version: int) -> NaiveBayesModel:
        """Load a model version, regardless of its stage."""
        row = self.versions().filter(F.col("model_version") == version).first()
        if row is None:
            raise ModelNotFound(
                f"model version {version} is not in {self.versions_path}"
            )
        return self._models([row])[0]

    def was_staged(self, version: int) -> bool:
        """Return whether a version has ever been assigned a stage."""
        return (
            not self.stage_changes().filter(F.col("model_version") == version).isEmpty()
        )

    def transition(self, version: int, stage: str, archive: int | None = None) -> None:
        """Transition a version to a stage, and optionally ``archive`` another in the same write."""
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        transitions = (
            [(version, stage)]
            if archive is None
            else [(version, stage), (archive, ARCHIVED)]
        )
        for model_version, _ in transitions:
            self.load(model_version)
        first_id = (_get_max_value(self.stage_changes(), "change_id") or 0) + 1
        changes = [
            (change_id, *transition)
            for change_id, transition in enumerate(transitions, first_id)
        ]
        self._append(self.changes_path, changes, _STAGE_CHANGE_SCHEMA, "changed_at")

    def fork_stages(self, folder: str) -> "ModelRegistry":
        """Return a registry with shared versions and a copied stage log, to dry-run promotions."""
        fork = replace(self, changes_path=table_path(folder, "stage_changes"))
        self.stage_changes().write.parquet(fork.changes_path)
        return fork

    def copy_to(self, folder: str) -> "ModelRegistry":
        """Create an independent copy, writable even if the source tables are single files."""
        copy = ModelRegistry.at(self.spark, folder)
        self.terms().write.partitionBy("model_version").parquet(copy.terms_path)
        self.versions().write.parquet(copy.versions_path)
        self.stage_changes().write.parquet(copy.changes_path)
        return copy

    def _models(self, version_rows: Sequence[Row]) -> list[NaiveBayesModel]:
        terms_df = self.terms()
        return [
            NaiveBayesModel(
                terms_df.filter(F.col("model_version") == row.model_version).drop(
                    "model_version"
                ),
                row.log_prior_0,
                row.log_prior_1,
                row.model_version,
            )
            for row in version_rows
        ]

    def _append(
        self, path: str, rows: list[tuple], schema: str, time_column: str
    ) -> None:
        df = literal_frame(self.spark, rows, schema)
        df.withColumn(time_column, F.current_timestamp()).write.mode("append").parquet(
            path
        )


def _get_max_value(df: DataFrame, column: str) -> int | None:
    row = df.select(column).orderBy(F.desc(column)).first()
    return None if row is None else row[0]
