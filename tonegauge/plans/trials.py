"""Shared training helpers: split and tokenize a corpus once, then evaluate multiple trials on it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions.metrics import predict_label, rounded_probability
from tonegauge.functions.ratings import LABEL_THRESHOLD, binarize_label
from tonegauge.functions.text import comment_id
from tonegauge.operators.bayes import ALPHA, ClassStatistics, build_multi_model_scorer
from tonegauge.operators.evaluation import METRICS, cutoff_table, summarize
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.splits import (
    TRAIN,
    shuffle_key,
    split_columns,
    split_name,
    stratify,
    stratum,
)
from tonegauge.operators.term_blocks import TermBlocks, pack_documents
from tonegauge.operators.tfidf import BAG, tokenize_documents
from tonegauge.session import materialize, new_scratch_dir
from tonegauge.sources.tables import write_table


@dataclass(frozen=True)
class Trial:
    """A candidate model, evaluated against ``label`` on the rows where ``split`` is not null."""

    statistics: ClassStatistics
    label: Column
    split: Column
    alpha: float = ALPHA


def with_comment_id(corpus: DataFrame) -> DataFrame:
    """Add the ``comment_id`` column used to split the corpus."""
    return corpus.withColumn("comment_id", comment_id("comment_text"))


def prepare_documents(
    corpus: DataFrame, thresholds: Sequence[float] = (LABEL_THRESHOLD,)
) -> DataFrame:
    """Tokenize and materialize a corpus, then add a label and split column per threshold.

    The raw text is not included in the output; ``row_no`` is a compact surrogate key for it.
    """
    keyed = with_comment_id(corpus).withColumns(
        {
            "row_no": F.monotonically_increasing_id(),
            "shuffle_key": shuffle_key("comment_id"),
        }
    )
    return _with_threshold_splits(_materialize_documents(keyed), thresholds)


def split_texts(corpus: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Like ``prepare_documents``, but keep raw text for packing instead of bags of words and ids."""
    keyed = with_comment_id(corpus).withColumn("shuffle_key", shuffle_key("comment_id"))
    texts = write_table(
        keyed.drop("comment_id"), new_scratch_dir(corpus.sparkSession, "texts")
    )
    return _with_threshold_splits(texts, thresholds)


def prepare_stratified_documents(corpus: DataFrame) -> DataFrame:
    """Like ``prepare_documents``, but add each document's ``stratum``, which shuffles the texts."""
    documents = _materialize_documents(
        stratify(with_comment_id(corpus), [binarize_label()])
    )
    return _with_splits(documents, [stratum()["label"]], [split_name(stratum())])


def label_of(labelling: int = 0) -> Column:
    """Return a prepared document's class label."""
    return F.col(f"class_{labelling}")


def split_of(labelling: int = 0) -> Column:
    """Return a prepared document's split name."""
    return F.col(f"part_{labelling}")


def split_if_in(*splits: str, labelling: int = 0) -> Column:
    """Return a prepared document's split name if it is one of ``splits``, otherwise null."""
    return F.when(split_of(labelling).isin(*splits), split_of(labelling))


def train_label(labelling: int = 0) -> Column:
    """Return a prepared document's label if it is in the train split, otherwise null."""
    return F.when(split_of(labelling) == TRAIN, label_of(labelling))


def filter_by_split(documents: DataFrame, *splits: str) -> DataFrame:
    """Filter to ``splits`` and select ``comment_id``, ``split_name``, ``label`` and the bag of words."""
    columns = (
        "comment_id",
        split_if_in(*splits).alias("split_name"),
        label_of().alias("label"),
        BAG,
    )
    return documents.select(*columns).filter(F.col("split_name").isNotNull())


def score_trials(
    documents: DataFrame, trials: Sequence[Trial], key: str = "row_no"
) -> DataFrame:
    """Score the held-out documents of all trials in one pass.

    Returns ``key``, ``trial`` (the trial index), ``split_name``, ``label``, ``probability`` and
    ``prediction``. The last two are null for a trial whose training set lacks a class.
    """
    label_split_cols = _label_and_split_columns(trials)
    split_cols = [f"split_{i}" for i in range(len(trials))]
    held_out = documents.select(key, BAG, *label_split_cols).dropna(
        how="all", subset=split_cols
    )
    return _held_out_predictions(
        _score_blocks(pack_documents(held_out), trials), trials, key
    )


def trial_cutoffs(
    documents: DataFrame | TermBlocks, trials: Sequence[Trial]
) -> DataFrame:
    """Build the ``cutoff_table`` per trial and split. For unfitted trials, only counts are valid."""
    if isinstance(documents, TermBlocks):
        scored = _held_out_predictions(
            _score_blocks(documents, trials).select(
                "*", *_label_and_split_columns(trials)
            ),
            trials,
        )
    else:
        scored = score_trials(documents, trials).drop("row_no")
    scored = scored.withColumn("probability", rounded_probability())
    return cutoff_table(materialize(scored.fillna(0)), ["trial", "split_name"])


def trial_metrics(cutoffs: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Summarize one split's cutoffs into one row per trial, with counts and, if fitted, ``METRICS``."""
    trial_stats = literal_frame(
        cutoffs.sparkSession,
        [
            (i, sum(stats.n_docs), stats.n_terms, stats.has_both_classes)
            for i, stats in enumerate(trial.statistics for trial in trials)
        ],
        "trial int, n_train bigint, n_terms bigint, fitted boolean",
    )
    metrics = trial_stats.join(summarize(cutoffs, ["trial"]), "trial", "left")
    metrics = metrics.fillna(0, [name for name in metrics.columns if name != "roc_auc"])
    return metrics.select(
        "trial",
        "n_train",
        (F.col("n_positive") + F.col("n_negative")).alias("n_held_out"),
        "n_terms",
        *(F.when(F.col("fitted"), F.col(name)).alias(name) for name in METRICS),
    )


def mark_best(metrics: DataFrame) -> DataFrame:
    """Add ``is_best``, flagging the first trial with the highest recall if it is above 0.

    The window is unpartitioned, which is safe because ``trial_metrics`` returns few rows.
    """
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("recall"), "trial"))
    return metrics.withColumn(
        "is_best", (rank == 1) & (F.col("recall") > 0).eqNullSafe(True)
    )


def trial_setting(values: Sequence) -> Column:
    """Return the element of ``values`` at each row's ``trial`` index."""
    return F.lit(list(values))[F.col("trial")]


def _label_and_split_columns(trials: Sequence[Trial]) -> list[Column]:
    labels = [trial.label.alias(f"label_{i}") for i, trial in enumerate(trials)]
    return labels + [trial.split.alias(f"split_{i}") for i, trial in enumerate(trials)]


def _score_blocks(blocks: TermBlocks, trials: Sequence[Trial]) -> DataFrame:
    """Return the documents with the ``probabilities`` of the fitted trials, if there are any."""
    model_specs = [
        (t.statistics, t.alpha) for t in trials if t.statistics.has_both_classes
    ]
    if not model_specs:
        return blocks.map(lambda block: block.documents, blocks.keys)
    return build_multi_model_scorer(model_specs).score_blocks(
        blocks, *blocks.keys.names
    )


def _held_out_predictions(
    scored: DataFrame, trials: Sequence[Trial], *keys: str
) -> DataFrame:
    indices = range(len(trials))
    fitted_indices = [i for i in indices if trials[i].statistics.has_both_classes]
    probability_exprs = {
        i: f"probabilities[{position}]" for position, i in enumerate(fitted_indices)
    }
    stack_args = ", ".join(
        f"{i}, split_{i}, label_{i}, double({probability_exprs.get(i, 'NULL')})"
        for i in indices
    )
    stack_expr = (
        f"stack({len(trials)}, {stack_args}) AS (trial, split_name, label, probability)"
    )
    held_out = scored.selectExpr(*keys, stack_expr).filter(
        F.col("split_name").isNotNull()
    )
    return held_out.withColumn("prediction", predict_label())


def _materialize_documents(df: DataFrame) -> DataFrame:
    """Tokenize and write to Parquet, so label-only scans can prune the bag-of-words column."""
    documents = tokenize_documents(df, "comment_text", *df.drop("comment_text").columns)
    return write_table(documents, new_scratch_dir(df.sparkSession, "documents"))


def _with_threshold_splits(
    materialized: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    labels = [binarize_label(threshold=threshold) for threshold in thresholds]
    splits = split_columns(materialized, labels, "shuffle_key")
    return _with_splits(materialized, labels, splits).drop("shuffle_key")


def _with_splits(
    documents: DataFrame, labels: list[Column], splits: list[Column]
) -> DataFrame:
    label_cols = {f"class_{i}": label for i, label in enumerate(labels)}
    return documents.withColumns(
        label_cols | {f"part_{i}": split for i, split in enumerate(splits)}
    )
