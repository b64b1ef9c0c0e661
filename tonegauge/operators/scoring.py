"""Score documents with fitted models.

A document's terms are looked up and summed map-side, so only one narrow row per document is
shuffled, and very frequent texts do not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tonegauge.functions.metrics import is_flagged, predict_label, predict_proba
from tonegauge.operators.frames import union_all
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.models import TextModel
from tonegauge.operators.term_blocks import Block, TermBlocks
from tonegauge.operators.tfidf import (
    tokenize_documents,
    document_keys,
    squared_weight,
    explode_terms,
)
from tonegauge.session import materialize


def term_contributions(suffix: str = "") -> dict[str, Column]:
    """Return a term's contributions to the dot product (``pull``) and squared norm (``square``)."""
    return {
        f"pull{suffix}": F.expr(f"tf * idf{suffix} * coefficient{suffix}"),
        f"square{suffix}": squared_weight(f"idf{suffix}"),
    }


def probability_from_sums(intercept: Column | float, suffix: str = "") -> Column:
    """Compute a document's probability from its summed ``term_contributions``.

    Falls back to the prior if the document has no in-vocabulary terms.
    """
    return predict_proba(
        intercept + F.expr(f"coalesce(pull{suffix} / sqrt(square{suffix}), 0)")
    )


class Scorer:
    """Scores documents with one or more models. Reusable across tables and micro-batches.

    ``weights`` has a row per ``term`` with ``idf_<i>`` and ``coefficient_<i>`` for each model,
    null where the term is not in that model's vocabulary.
    """

    def __init__(self, weights: DataFrame, intercepts: Sequence[float]):
        self._intercepts = intercepts
        self._index = TermIndex(
            weights, F.coalesce(*(f"idf_{i}" for i in range(len(intercepts))))
        )

    @classmethod
    def of(cls, *models: TextModel) -> "Scorer":
        """Build a scorer by merging the models' coefficient tables."""
        weights = union_all(
            model.coefficients.withColumnsRenamed(
                {"idf": f"idf_{i}", "coefficient": f"coefficient_{i}"}
            )
            for i, model in enumerate(models)
        )
        if len(models) > 1:
            merged_cols = [
                F.max(name).alias(name) for name in weights.columns if name != "term"
            ]
            weights = materialize(weights.groupBy("term").agg(*merged_cols))
        return cls(weights, [model.intercept for model in models])

    def score_all(self, documents: DataFrame) -> DataFrame:
        """Replace each bag of words with ``probabilities``, an array with one element per model."""
        intercepts = {
            f"_{i}": intercept for i, intercept in enumerate(self._intercepts)
        }
        exprs = {
            name: expr
            for suffix in intercepts
            for name, expr in term_contributions(suffix).items()
        }
        scores = F.array(
            *(
                probability_from_sums(intercepts[suffix], suffix)
                for suffix in intercepts
            )
        )
        sums = self._index.sums(explode_terms(documents), exprs)
        return sums.select(*document_keys(documents), scores.alias("probabilities"))

    def score_blocks(self, blocks: TermBlocks, *keys: str) -> DataFrame:
        """Score a packed corpus like ``score_all``, keeping only its ``keys`` columns."""
        intercepts = {
            f"_{i}": intercept for i, intercept in enumerate(self._intercepts)
        }
        sum_fields = [
            StructField(name, DoubleType())
            for suffix in intercepts
            for name in term_contributions(suffix)
        ]
        schema = StructType([*(blocks.keys[name] for name in keys), *sum_fields])
        sums = blocks.map_with(
            self._index.table, partial(_block_sums, keys, list(intercepts)), schema
        )
        scores = F.array(
            *(
                probability_from_sums(intercepts[suffix], suffix)
                for suffix in intercepts
            )
        )
        return sums.select(*keys, scores.alias("probabilities"))

    def score(self, documents: DataFrame, details: bool = False) -> DataFrame:
        """Replace each bag of words with the first model's ``probability`` and ``prediction``.

        Documents with no in-vocabulary terms are kept and get the prior. ``details`` adds
        ``n_known_terms`` and ``length``, the L2 norm of the unnormalized TF-IDF weights.
        """
        in_vocab = F.when(F.col("idf_0").isNotNull(), 1)
        sums = self._index.sums(
            explode_terms(documents), {**term_contributions("_0"), "known": in_vocab}
        )
        output_cols = [self._first_probability()]
        if details:
            output_cols.append(
                F.coalesce("known", F.lit(0)).cast("int").alias("n_known_terms")
            )
            output_cols.append(F.sqrt("square_0").alias("length"))
        scored = sums.select(*document_keys(documents), *output_cols)
        return scored.withColumn("prediction", predict_label())

    def explain(self, documents: DataFrame, k: int = 3) -> DataFrame:
        """Return the top ``k`` positively contributing terms per document the first model flags."""
        keys = document_keys(documents)
        exprs = term_contributions("_0")
        sort_key = F.struct((-exprs["pull_0"]).alias("negated"), "term")
        ranked_terms = F.sort_array(
            F.collect_list(F.when(exprs["pull_0"] > 0, sort_key))
        )
        return (
            self._index.attach(explode_terms(documents))
            .groupBy(*keys)
            .agg(
                *(F.sum(expr).alias(name) for name, expr in exprs.items()),
                F.slice(ranked_terms, 1, k).alias("pushes"),
            )
            .filter(is_flagged(self._first_probability()))
            .select("*", F.posexplode("pushes").alias("place", "push"))
            .select(
                *keys,
                (F.col("place") + 1).alias("term_rank"),
                "push.term",
                (-F.col("push.negated") / F.sqrt("square_0")).alias("contribution"),
            )
        )

    def _first_probability(self) -> Column:
        return probability_from_sums(self._intercepts[0], "_0").alias("probability")


def predict(
    df: DataFrame, model: TextModel, text_col: str, *keys: Column | str
) -> DataFrame:
    """Score ``text_col`` for each row. ``keys`` identify the row; other columns are dropped."""
    return Scorer.of(model).score(tokenize_documents(df, text_col, *keys))


def _block_sums(
    keys: Sequence[str],
    models: Sequence[str],
    block: Block,
    weights: Mapping[str, np.ndarray],
) -> pa.Table:
    """Sum ``term_contributions`` per document and model; null if no term is in the vocabulary."""
    documents = block.documents.select(keys)
    for suffix in models:
        tfidf = block.tf * weights[f"idf{suffix}"][block.places]
        dot_product = block.per_document(
            tfidf * weights[f"coefficient{suffix}"][block.places]
        )
        norm_sq = block.per_document(tfidf * tfidf)
        for name, values in (("pull", dot_product), ("square", norm_sq)):
            documents = documents.append_column(
                name + suffix, pa.array(values, mask=norm_sq == 0)
            )
    return documents
