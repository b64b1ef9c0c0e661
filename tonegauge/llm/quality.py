"""Document quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratio between good and bad documents, and a
linear hinge-loss model is fitted to the resulting vectors (Wang and Manning, "Baselines and
bigrams", 2012). N-grams are built from both words and word shapes, so the model can detect all-caps
text, lists and repetition even in out-of-vocabulary words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.arrays import hash_ngrams, mix64, counts_to_offsets, runs
from tonegauge.llm.blocks import TextBlock, Words, split_batches
from tonegauge.llm.corpus import WHITE_SPACE, text_or_empty
from tonegauge.llm.labelled import labelled_sample
from tonegauge.llm.linear_svm import Sigmoid, fit_linear_svm
from tonegauge.operators.frames import repartition_small_scan

FEATURE_BITS = 20
WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)
EXCERPT_WORDS = 16
# Calibrated so that a document on its class's margin gets a probability of 0.95 for that class.
_SCORE_CALIBRATOR = Sigmoid(slope=3.0)


@dataclass(frozen=True)
class QualityClassifier:
    """NBSVM model over hashed n-grams: log-count ``ratios``, fitted ``weights`` and ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        per_class: int = 4000,
        bytes_per_class: int = 12 << 20,
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Train on the texts in ``docs`` using ``labels`` (``doc_id``, ``label``; 1 is good).

        The sample is limited to ``per_class`` documents and ``bytes_per_class`` of text per label.
        Each example is augmented with a short excerpt from its middle to improve accuracy on short
        texts. Class weights are balanced. If only one class is present, the model always predicts
        that class; with no examples, it accepts every text.
        """
        sample = _limit_bytes_per_class(
            labelled_sample(docs, labels, per_class), bytes_per_class
        )
        texts = F.posexplode(F.array("text", _excerpt())).alias("part", "text")
        sample = repartition_small_scan(sample, "doc_id").select("draw", "label", texts)
        schema = "draw bigint, label int, part int, features array<int>"
        table = sample.mapInArrow(_add_features, schema).toArrow()
        table = table.sort_by([("draw", "ascending"), ("part", "ascending")])
        is_good = table["label"].to_numpy() == 1
        n_features = 1 << FEATURE_BITS
        if is_good.all() or not is_good.any():
            zeros = np.zeros(n_features, np.float32)
            return cls(zeros, zeros, 1.0 if is_good.all() else -1.0)

        examples = [features.values.to_numpy() for features in table["features"]]
        ratios = log_count_ratios(examples, is_good, n_features)
        rows = [(features, _l2_normalize(ratios[features])) for features in examples]
        costs = cost * 0.5 / np.where(is_good, is_good.mean(), 1 - is_good.mean())
        weights, bias = fit_linear_svm(
            rows, np.where(is_good, 1, -1), costs, n_features
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, text_col: str = "text") -> Column:
        """Return the probability (0 to 1) that the full text in ``text_col`` is high quality.

        Null, empty and blank texts have no n-grams, so their score depends only on the bias.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            margins = np.concatenate(
                [[], *(self.margins(batch["text"]) for batch in batches)]
            )
            return pa.array(_SCORE_CALIBRATOR(margins))

        return predict_quality(text_or_empty(text_col))

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed distance from the decision boundary; positive is good."""
        doc_indices, features = ngram_features(texts)
        values = self.ratios[features]
        dot_products = np.bincount(
            doc_indices, values * self.weights[features], len(texts)
        )
        norms = np.sqrt(np.bincount(doc_indices, values * values, len(texts)))
        return dot_products / np.maximum(norms, 1e-12) + self.bias


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Train on ``labels`` and keep the rows scoring at least ``min_score``, preserving columns."""
    return docs.filter(QualityClassifier.fit(docs, labels).score() >= min_score)


def log_count_ratios(
    examples: list[np.ndarray], is_good: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute ln(fraction of good examples with a feature / fraction of bad examples with it).

    Smoothing adds one pseudocount, split in proportion to class size, so unseen features get
    exactly 0.
    """
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, is_good.astype(int)):
        counts[label, features] += 1
    bad_freq, good_freq = counts / np.bincount(is_good)[:, None] + 2 / len(examples)
    return np.log(good_freq / bad_freq).astype(np.float32)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed n-gram features as sorted, distinct (document index, feature index) pairs."""
    words = TextBlock(texts).words()
    doc_indices = words.owners()
    hashes = words.hashes()
    pairs = []
    for tokens, orders in (
        (hashes, WORD_GRAMS),
        (_word_shape_features(words, hashes), SHAPE_GRAMS),
    ):
        for n in orders:
            features = (hash_ngrams(tokens, n) >> (64 - FEATURE_BITS)).astype(np.int64)
            start_doc = doc_indices[: len(features)]
            end_doc = doc_indices[n - 1 :]
            pairs.append(((start_doc << FEATURE_BITS) | features)[start_doc == end_doc])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[runs(pairs)[0]]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _word_shape_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: first and last byte classes, length bucket and repeated-word flag."""
    byte_classes = np.arange(256, dtype=np.uint64)
    byte_classes[ord("A") : ord("Z") + 1] = ord("A")
    byte_classes[ord("0") : ord("9") + 1] = ord("0")
    byte_classes[ord("a") : ord("z") + 1] = byte_classes[0x80:] = ord("a")
    data = words.block.data
    length_bucket = np.frexp(words.ends - words.starts)[1].astype(np.uint64)
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    first_class = byte_classes[data[words.starts]]
    last_class = byte_classes[data[words.ends - 1]]
    return mix64(
        first_class | (last_class << 8) | (length_bucket << 16) | (is_repeat[:-1] << 24)
    )


def _excerpt() -> Column:
    words = F.split("text", f"[{WHITE_SPACE}]+")
    return F.array_join(
        F.slice(words, F.shiftright(F.size(words), 1) + 1, EXCERPT_WORDS), " "
    )


def _add_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_indices, features = ngram_features(batch["text"])
        offsets = counts_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
        doc_features = pa.ListArray.from_arrays(
            offsets.astype(np.int32), features.astype(np.int32)
        )
        yield batch.drop_columns("text").append_column("features", doc_features)


def _limit_bytes_per_class(sample: DataFrame, bytes_per_class: int) -> DataFrame:
    """Keep each class's documents in ``draw`` order until its byte budget is exhausted.

    Documents larger than one eighth of the budget are skipped.
    """
    sample = sample.filter(F.octet_length("text") <= bytes_per_class // 8)
    remaining_bytes = [bytes_per_class] * 2
    max_hashes = [None, None]
    sizes = sample.select("draw", "label", F.octet_length("text"))
    for doc_hash, label, size in sorted(sizes.collect()):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            max_hashes[label] = doc_hash
    thresholds = F.array(*(F.lit(doc_hash).cast("bigint") for doc_hash in max_hashes))
    return sample.filter(F.col("draw") <= thresholds[F.col("label")])


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.linalg.norm(values)), 1e-12)
