"""End-to-end release pipeline, from rated comments to live predictions."""

from pyspark.sql import DataFrame

from tonegauge.functions.ratings import LABEL_THRESHOLD
from tonegauge.operators.bayes import fit_classifier
from tonegauge.plans.refinery import build_gold, build_silver
from tonegauge.plans.training import load_training_data
from tonegauge.plans.trials import prepare_documents, train_label
from tonegauge.sources.event_log import EventLog
from tonegauge.sources.lakehouse import Lakehouse
from tonegauge.sources.registry import PRODUCTION, ModelRegistry
from tonegauge.streaming.scoring import LiveScorer


def release_model(
    lake: Lakehouse, bronze: DataFrame, registry: ModelRegistry, name: str
) -> int:
    """Build silver and gold, then train, register and promote a model, and return its version.

    ``name`` is the release's idempotency key. A rerun performs only the missing steps: it neither
    registers a duplicate version nor promotes one that has since been withdrawn.
    """
    version = registry.version_of(name)
    if version is None:
        build_silver(lake, bronze)
        build_gold(lake)
        model = fit_classifier(
            prepare_documents(load_training_data(lake)), train_label()
        )
        version = registry.model_write(model, LABEL_THRESHOLD, origin=name)
    if not registry.was_staged(version):
        registry.transition(version, PRODUCTION)
    return version


def release_and_score(
    lake: Lakehouse,
    bronze: DataFrame,
    registry: ModelRegistry,
    event_log: EventLog,
    name: str,
) -> DataFrame:
    """Release a model, score any unprocessed events in the log, and return all scores."""
    release_model(lake, bronze, registry, name)
    scorer = LiveScorer(lake.spark, lake.path("serving.live_scores"), registry)
    return scorer.catch_up(event_log.stream_from_earliest())
