"""Model retraining and promotion, triggered by each rated delivery."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import DECISION_CUTOFF
from tonegauge.functions.ratings import LABEL_THRESHOLD, binarize_label
from tonegauge.functions.text import comment_id
from tonegauge.operators.bayes import block_statistics, fit_naive_bayes
from tonegauge.operators.evaluation import tune_cutoff
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.layers import rated_corpus
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.splits import TEST, TRAIN, VALIDATION, stable_split_name
from tonegauge.operators.term_blocks import KeyedBlocks, TermBlocks
from tonegauge.session import materialize
from tonegauge.sources.batch_tables import BatchTable, KeyedTable
from tonegauge.sources.registry import PRODUCTION, ModelRegistry
from tonegauge.streaming.steps import DeliveryJob

# A resumed job may have stored bags of words instead of texts.
_DOCUMENTS_SCHEMA = "comment_id string, label int, comment_text string, bag struct<words: array<string>>"
DECISIONS_SCHEMA = (
    "load_date date, n_train bigint, incumbent_version bigint, incumbent_f1 double, "
    "incumbent_tuned_f1 double, candidate_version bigint, candidate_f1 double, "
    "gain_error double, promoted boolean"
)
_CANDIDATE, _INCUMBENT = 0, 1


class PromotionDecision(NamedTuple):
    """The result of evaluating a candidate model. There is no candidate if data is insufficient.

    ``incumbent_f1`` is measured at the incumbent's deployed cutoff, and ``incumbent_tuned_f1`` at
    its optimal cutoff. ``gain_error`` is the standard error of ``candidate_f1 - incumbent_f1``.
    """

    n_train: int
    incumbent_version: int | None
    incumbent_f1: float | None = None
    incumbent_tuned_f1: float | None = None
    candidate_version: int | None = None
    candidate_f1: float | None = None
    gain_error: float | None = None
    promoted: bool = False


class Retrainer(DeliveryJob):
    """Retrains after each delivery and promotes models that significantly outperform production.

    Every fit uses the full corpus, with each text labeled from its latest load. Split assignment is
    stable, so earlier models' training data never leaks into the test set. Both models' cutoffs are
    tuned for validation F1. The candidate is promoted if its test F1 exceeds the deployed
    incumbent's by ``min_std_errors`` standard errors and is at least the tuned incumbent's, or if
    there is no production model and its F1 is positive. A rejected candidate stays registered
    without a stage, and a replaced incumbent is archived. Each decision is persisted before it is
    applied, so a restart applies the same one.

    A running job holds the corpus as term blocks and upserts each delivery into them. The blocks
    are rebuilt from the stored texts only after a restart or when the corpus has doubled in size.
    """

    one_step_per_load = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: ModelRegistry,
        min_std_errors: float = 2.0,
    ):
        super().__init__(spark, root)
        self.registry = registry
        self.min_errors = min_std_errors
        self.corpus = KeyedTable(
            spark, f"{root}/corpus", _DOCUMENTS_SCHEMA, ["comment_id"]
        )
        self.decisions = BatchTable(spark, f"{root}/decisions", DECISIONS_SCHEMA)
        self._packed: KeyedBlocks | None = None
        self._packed_step: int | None = None

    def seed(self, corpus: DataFrame) -> None:
        """Initialize the job with a rated corpus. This is a no-op if it already has one."""
        if not self.corpus.changes.batch_ids():
            self.corpus.upsert(0, _to_documents(corpus))

    def process_step(self, df: DataFrame, step_id: int) -> None:
        self.corpus.upsert(step_id, _to_documents(rated_corpus(df)))
        if not self.decisions.has(step_id):
            (load_date,) = df.select("load_date").first() or [None]
            decision = (load_date, *self._challenge(step_id))
            self.decisions.write(
                step_id, literal_frame(self.spark, [decision], DECISIONS_SCHEMA)
            )
        decision = self.decisions.scan([step_id]).first()
        if decision.promoted and not self.registry.was_staged(
            decision.candidate_version
        ):
            self.registry.transition(
                decision.candidate_version,
                PRODUCTION,
                archive=decision.incumbent_version,
            )

    def result(self) -> DataFrame:
        return self.decisions.read()

    def _packed_corpus(self, step_id: int) -> KeyedBlocks:
        changes, blocks = self.corpus.changes, None
        if changes.batch_ids(before=step_id)[-1:] == [self._packed_step]:
            blocks = self._packed.upsert(_to_examples(changes.scan([step_id])))
        if blocks is None:
            blocks = KeyedBlocks.of(
                _to_examples(self.corpus.read(before=step_id + 1)), "text", "id"
            )
        self._packed, self._packed_step = blocks, step_id
        return blocks

    def _challenge(self, step_id: int) -> PromotionDecision:
        incumbent = self.registry.find()
        blocks = self._packed_corpus(step_id)
        (statistics,) = block_statistics(blocks, ["train_label"])
        decision = PromotionDecision(
            sum(statistics.n_docs), incumbent and incumbent.version
        )
        if not statistics.has_both_classes:
            return decision
        candidate = fit_naive_bayes(statistics)
        scored = _score_holdout(blocks, [candidate, *filter(None, [incumbent])])

        cutoffs = _find_best_cutoffs(scored)
        if not cutoffs:
            return decision
        outcome_counts = _count_test_outcomes(scored, cutoffs)
        tuned_candidate, origin = (
            candidate.flagging_above(cutoffs[_CANDIDATE]),
            f"{self.root}#{step_id}",
        )
        decision = decision._replace(
            candidate_version=self.registry.model_write(
                tuned_candidate, LABEL_THRESHOLD, origin
            ),
            candidate_f1=compute_f1(outcome_counts, "candidate"),
        )
        if incumbent is None:
            return decision._replace(promoted=decision.candidate_f1 > 0)
        deployed_f1 = compute_f1(outcome_counts, "deployed")
        tuned_f1 = compute_f1(outcome_counts, "tuned")
        std_error = compute_f1_diff_std_error(outcome_counts, "candidate", "deployed")
        is_significant_gain = (
            decision.candidate_f1 > deployed_f1 + self.min_errors * std_error
        )
        return decision._replace(
            incumbent_f1=deployed_f1,
            incumbent_tuned_f1=tuned_f1,
            gain_error=std_error,
            promoted=is_significant_gain and decision.candidate_f1 >= tuned_f1,
        )


def compute_f1(outcome_counts: Sequence[Row], pred_col: str) -> float:
    """Compute F1 from rows with a ``count`` per ``label`` and 0/1 prediction in ``pred_col``."""
    true_positives = sum(
        row["count"] * row["label"] * row[pred_col] for row in outcome_counts
    )
    return 2 * true_positives / _f1_denominator(outcome_counts, pred_col)


def compute_f1_diff_std_error(
    outcome_counts: Sequence[Row], pred_col_a: str, pred_col_b: str
) -> float:
    """Compute the standard error of a paired difference in F1, using the delta method."""

    def influence(row: Row, pred_col: str) -> float:
        residual = 2 * row["label"] * row[pred_col] - compute_f1(
            outcome_counts, pred_col
        ) * (row["label"] + row[pred_col])
        return residual / _f1_denominator(outcome_counts, pred_col)

    differences = (
        (row, influence(row, pred_col_a) - influence(row, pred_col_b))
        for row in outcome_counts
    )
    return math.sqrt(
        sum(row["count"] * difference**2 for row, difference in differences)
    )


def _f1_denominator(outcome_counts: Sequence[Row], pred_col: str) -> int:
    return max(
        sum(row["count"] * (row["label"] + row[pred_col]) for row in outcome_counts), 1
    )


def _to_documents(corpus: DataFrame) -> DataFrame:
    keys = (
        comment_id("comment_text").alias("comment_id"),
        binarize_label().alias("label"),
    )
    return corpus.select(*keys, "comment_text")


def _to_examples(documents: DataFrame) -> DataFrame:
    return documents.withColumn("split_name", stable_split_name()).select(
        F.unhex("comment_id").alias("id"),
        F.coalesce("comment_text", F.array_join("bag.words", " ")).alias("text"),
        "label",
        "split_name",
        F.when(F.col("split_name") == TRAIN, F.col("label")).alias("train_label"),
    )


def _score_holdout(corpus: TermBlocks, models: list[NaiveBayesModel]) -> DataFrame:
    """Score the holdout splits, rounding probabilities so summation order cannot break ties."""
    rounded = F.transform("probabilities", lambda value: F.round(value, 9)).alias(
        "probabilities"
    )
    scored = Scorer.of(*models).score_blocks(corpus, "split_name", "label")
    holdout = scored.filter(F.col("split_name") != TRAIN)
    return materialize(holdout.select("split_name", "label", rounded))


def _find_best_cutoffs(scored: DataFrame) -> list[float]:
    """Return, per model, the midpoint between its F1-optimal cutoff and the next lower score."""
    score = F.posexplode("probabilities").alias("model", "probability")
    validation = scored.filter(F.col("split_name") == VALIDATION).select("*", score)
    cutoffs = [
        row.cutoff for row in sorted(tune_cutoff(validation, ["model"]).collect())
    ]
    if not cutoffs:
        return []
    below_cutoff = validation.filter(
        F.col("probability") < F.lit(cutoffs)[F.col("model")]
    )
    next_lower_scores = dict(
        below_cutoff.groupBy("model").agg(F.max("probability")).collect()
    )
    return [
        (cutoff + next_lower_scores.get(model, 0)) / 2
        for model, cutoff in enumerate(cutoffs)
    ]


def _count_test_outcomes(scored: DataFrame, cutoffs: list[float]) -> list[Row]:
    """Count test examples by label and by each model variant's prediction."""
    variants = {"candidate": (_CANDIDATE, cutoffs[_CANDIDATE])}
    if len(cutoffs) > _INCUMBENT:
        variants["deployed"] = _INCUMBENT, DECISION_CUTOFF
        variants["tuned"] = _INCUMBENT, cutoffs[_INCUMBENT]
    pred_cols = [
        (F.col("probabilities")[model] > cutoff).cast("int").alias(name)
        for name, (model, cutoff) in variants.items()
    ]
    return (
        scored.filter(F.col("split_name") == TEST)
        .groupBy("label", *pred_cols)
        .count()
        .collect()
    )
