"""Multinomial Naive Bayes training on TF-IDF weights.

MLlib's implementation smooths the class priors and holds the vocabulary in a single process. This
one uses empirical priors and keeps all per-term data in DataFrames.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.errors import SingleClassError
from tonegauge.functions.metrics import total
from tonegauge.operators.frames import with_unique_id
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.term_blocks import Block, TermBlocks, pack_documents
from tonegauge.operators.tfidf import BAG, smoothed_idf, term_counts
from tonegauge.session import materialize

ALPHA = 1.0
CLASSES = (0, 1)


@dataclass(frozen=True)
class ClassStatistics:
    """Sufficient statistics for fitting a Naive Bayes model.

    ``table`` has ``term`` and ``idf``, plus ``mass_0`` and ``mass_1``, the term's summed weight in
    each class. Training sets aggregated together share one table, with their columns distinguished
    by ``suffix``. ``masses`` and ``n_docs`` hold the total mass and document count of each class.
    """

    table: DataFrame
    n_terms: int
    masses: Sequence[float]
    n_docs: Sequence[float]
    suffix: str = ""

    @classmethod
    def measure(cls, table: DataFrame, n_docs: Sequence[float]) -> "ClassStatistics":
        """Compute statistics from a materialized or cached table of term masses."""
        n_terms, *masses = table.agg(
            F.count("*"), total("mass_0"), total("mass_1")
        ).first()
        return cls(table, n_terms, masses, n_docs)

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes have documents, as required to fit a model."""
        return all(self.n_docs)

    def column(self, name: str) -> Column:
        """Return this training set's ``idf``, ``mass_0`` or ``mass_1`` column."""
        return F.col(name + self.suffix)

    def terms(self, *columns: Column) -> DataFrame:
        """Select ``term``, ``idf`` and ``columns`` for this training set's vocabulary."""
        idf = self.column("idf")
        return self.table.filter(idf.isNotNull()).select(
            "term", idf.alias("idf"), *columns
        )

    def log_priors(self) -> list[float]:
        """Return the unsmoothed log prior of each class."""
        if not self.has_both_classes:
            raise SingleClassError()
        return [math.log(size / sum(self.n_docs)) for size in self.n_docs]

    def log_thetas(self, alpha: float = ALPHA) -> list[Column]:
        """Return the log probability of a term in each class, with additive smoothing."""
        denominators = [mass + alpha * self.n_terms for mass in self.masses]
        thetas = [(self.column(f"mass_{c}") + alpha) / denominators[c] for c in CLASSES]
        return [F.log(thetas[c]).alias(f"log_theta_{c}") for c in CLASSES]


def fit_naive_bayes(
    statistics: ClassStatistics, alpha: float = ALPHA
) -> NaiveBayesModel:
    """Fit a model with smoothing ``alpha``, without another pass over the documents."""
    terms = statistics.terms(*statistics.log_thetas(alpha))
    return NaiveBayesModel(terms, *statistics.log_priors())


def build_multi_model_scorer(
    model_specs: Sequence[tuple[ClassStatistics, float]],
) -> Scorer:
    """Build a scorer with one model per (statistics, alpha) pair. All must share the same table."""
    columns, intercepts = [], []
    for i, (statistics, alpha) in enumerate(model_specs):
        log_theta_clean, log_theta_toxic = statistics.log_thetas(alpha)
        columns.append(statistics.column("idf").alias(f"idf_{i}"))
        columns.append((log_theta_toxic - log_theta_clean).alias(f"coefficient_{i}"))
        log_priors = statistics.log_priors()
        intercepts.append(log_priors[1] - log_priors[0])
    return Scorer(model_specs[0][0].table.select("term", *columns), intercepts)


def class_statistics(
    documents: DataFrame, labels: Sequence[Column]
) -> list[ClassStatistics]:
    """Compute the vocabulary, IDF and class masses for several training sets in shared passes.

    Each of ``labels`` defines one training set: 0 or 1 for its documents and null for the others.
    Each additional set adds columns, not rows or shuffles. ``documents`` is read once.
    """
    label_cols = [f"label_{i}" for i in range(len(labels))]
    labelled_df = documents.select(
        BAG, *(label.alias(name) for label, name in zip(labels, label_cols))
    )
    return block_statistics(
        pack_documents(labelled_df.filter(F.coalesce(*label_cols).isNotNull())),
        label_cols,
    )


def block_statistics(
    blocks: TermBlocks, labels: Sequence[str]
) -> list[ClassStatistics]:
    """Compute ``class_statistics`` on packed documents, one training set per ``labels`` column."""
    set_ids = range(len(labels))
    count_cols = [f"n_{c}_{i}" for i in set_ids for c in CLASSES]
    block_counts = blocks.map(
        partial(_class_sizes, labels), _fields(count_cols, "bigint")
    )
    class_sizes = block_counts.agg(
        *(F.array(*(total(f"n_{c}_{i}") for c in CLASSES)) for i in set_ids)
    ).first()

    doc_freq_schema = "term string, " + _fields(
        [f"doc_freq_{i}" for i in set_ids], "bigint"
    )
    idfs = [
        smoothed_idf(F.sum(f"doc_freq_{i}"), sum(class_sizes[i])).alias(f"idf_{i}")
        for i in set_ids
    ]
    vocabulary = (
        blocks.map(partial(_term_sums, labels), doc_freq_schema)
        .groupBy("term")
        .agg(*idfs)
    )

    mass_cols = [f"mass_{c}_{i}" for i in set_ids for c in CLASSES]
    schema = f"{doc_freq_schema}, {_fields(mass_cols, 'double')}"
    table = materialize(
        blocks.map_with(vocabulary, partial(_term_masses, labels), schema)
        .groupBy("term")
        .agg(*idfs, *(F.sum(name).alias(name) for name in mass_cols))
    )

    totals = table.agg(
        *(
            F.struct(F.count(f"idf_{i}"), *(total(f"mass_{c}_{i}") for c in CLASSES))
            for i in set_ids
        )
    ).first()
    return [
        ClassStatistics(table, totals[i][0], totals[i][1:], class_sizes[i], f"_{i}")
        for i in set_ids
    ]


def fit_classifier(
    documents: DataFrame, label: Column, alpha: float = ALPHA
) -> NaiveBayesModel:
    """Fit the vocabulary, IDF and model on the documents whose ``label`` is not null."""
    return fit_naive_bayes(class_statistics(documents, [label])[0], alpha)


def add_examples(table: DataFrame, documents: DataFrame) -> DataFrame:
    """Add documents to a table of term masses without changing its vocabulary.

    Each document has its vector norm in ``length`` and its per-class sample weights in ``count_0``
    and ``count_1``.
    """
    increments = term_counts(documents).selectExpr(
        "term", *(f"tf * count_{c} / length AS added_{c}" for c in CLASSES)
    )
    masses = [
        (F.max(f"mass_{c}") + F.max("idf") * total(f"added_{c}")).alias(f"mass_{c}")
        for c in CLASSES
    ]
    by_term = table.unionByName(increments, allowMissingColumns=True).groupBy("term")
    return by_term.agg(F.max("idf").alias("idf"), *masses).filter(
        F.col("idf").isNotNull()
    )


def self_train(
    labelled_stats: ClassStatistics,
    unlabelled_df: DataFrame,
    passes: int = 3,
    weight: float = 0.1,
) -> NaiveBayesModel:
    """Adapt a model to unlabelled documents by expectation maximization (Nigam et al., 2000).

    Each pass assigns soft labels with the current model, then refits on the labelled documents plus
    the unlabelled ones, each weighted by ``weight``. The vocabulary and IDF remain fixed.
    """
    model = fit_naive_bayes(labelled_stats)
    labelled_masses = labelled_stats.terms(
        *(labelled_stats.column(f"mass_{c}").alias(f"mass_{c}") for c in CLASSES)
    )
    unlabelled_df = with_unique_id(unlabelled_df.select(BAG), "row_no")
    p_toxic = F.col("probability")
    soft_counts = [
        (weight * (1 - p_toxic)).alias("count_0"),
        (weight * p_toxic).alias("count_1"),
    ]
    for _ in range(passes):
        scored_df = Scorer.of(model).score(unlabelled_df, details=True)
        soft_labels = materialize(scored_df.select("row_no", "length", *soft_counts))
        added_counts = soft_labels.agg(total("count_0"), total("count_1")).first()
        table = materialize(
            add_examples(labelled_masses, unlabelled_df.join(soft_labels, "row_no"))
        )
        n_docs = [labelled_stats.n_docs[c] + added_counts[c] for c in CLASSES]
        model = fit_naive_bayes(ClassStatistics.measure(table, n_docs))
    return model


def _fields(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _class_sizes(labels: Sequence[str], block: Block) -> pa.Table:
    label_arrays = [block.documents[name].to_numpy() for name in labels]
    sizes = {
        f"n_{c}_{i}": [np.sum(y == c)]
        for i, y in enumerate(label_arrays)
        for c in CLASSES
    }
    return pa.table(sizes)


def _term_sums(labels: Sequence[str], block: Block, **sums: np.ndarray) -> pa.Table:
    """Return document frequencies and ``sums`` for the block's terms found in any training set."""
    set_masks = [block.documents[name].is_valid().to_numpy() for name in labels]
    counts = [block.per_term(mask[block.rows]).astype(np.int64) for mask in set_masks]
    doc_freqs = {f"doc_freq_{i}": count for i, count in enumerate(counts)}
    return pa.table({"term": block.terms, **doc_freqs, **sums}).filter(
        np.any(counts, axis=0)
    )


def _term_masses(
    labels: Sequence[str], block: Block, idfs: Mapping[str, np.ndarray]
) -> pa.Table:
    masses = {}
    for i, name in enumerate(labels):
        weights = block.tf * idfs[f"idf_{i}"][block.places]
        norms = np.sqrt(block.per_document(weights * weights))
        for c in CLASSES:
            class_mask = (block.documents[name].to_numpy() == c) & (norms > 0)
            scales = np.divide(1, norms, out=np.zeros_like(norms), where=class_mask)
            masses[f"mass_{c}_{i}"] = block.per_term(weights * scales[block.rows])
    return _term_sums(labels, block, **masses)
