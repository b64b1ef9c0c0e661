"""A toxicity classifier: a support vector machine with a subsequence string kernel.

A text is scored by its most toxic words, so surrounding text does not dilute an insult. The SVM is
trained on labelled sentences with multiple-instance learning (Andrews, Tsochantaridis and Hofmann,
2002): a toxic sentence is represented by its most discriminative word, and every word of a clean
sentence must be classified as clean.

The kernel is evaluated against only a few hundred Nystroem landmarks: the insults and the clean
words most similar to them. Gapped and padded spellings preserve most of an insult's subsequences.
Repeated letters and leetspeak do not, so the normalized spellings of such words are scored too.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.blocks import split_batches
from tonegauge.llm.corpus import store, text_or_empty
from tonegauge.llm.labelled import labelled_sample
from tonegauge.llm.linear_svm import Sigmoid, fit_linear_svm
from tonegauge.llm.string_kernel import SubsequenceKernel, nystroem_map
from tonegauge.llm.toxic_cues import (
    extract_chunks,
    find_cues,
    label_sentences,
    top_cue_words,
    readings,
    spelling_variants,
    word_counts,
)

CHUNK_CACHE_SIZE = 1 << 19
# Weight of an insult that is rare or also occurs in clean texts; two are needed to flag a text.
INCONCLUSIVE = 0.6

# A word on the toxic margin gets a probability of 0.98, and one on the decision boundary 0.16.
_PROBABILITY_SIGMOID = Sigmoid(slope=5.5, centre=0.3)
_SUSPICION_THRESHOLD = 0.2
# Placeholders for an arbitrary character in landmarks and examples. Neither occurs in any word.
_GAP, _FOREIGN = "_", "*"


@dataclass(frozen=True)
class KernelSettings:
    """Kernel and solver hyperparameters.

    The kernel is the cosine similarity over subsequences of ``order`` characters, raised to the
    power ``degree``. The solver uses at most ``max_insults`` representative toxic words and the
    ``max_clean`` most similar clean words; ``n_landmarks`` of these span the feature space.
    ``cost`` weights the hinge loss.
    """

    order: int = 2
    decay: float = 0.6
    degree: int = 4
    max_insults: int = 256
    max_clean: int = 6000
    n_landmarks: int = 512
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted kernel SVM: the kernel with its landmarks, their ``weights`` and the ``bias``.

    The first landmarks are the insults, and ``certainties`` holds a confidence weight for each.
    If ``kernel`` is None, every text scores 0.
    """

    kernel: SubsequenceKernel | None
    degree: int
    weights: np.ndarray
    bias: float
    certainties: np.ndarray

    @classmethod
    def fit(
        cls, sentences: DataFrame, settings: KernelSettings = KernelSettings()
    ) -> "ToxicityClassifier":
        """Fit on ``text`` and ``label`` (1 is toxic, 0 is clean); other labels are ignored.

        Words are counted over all distinct sentences in Spark; ``settings`` limits the size of the
        solver's input. If either class has no examples, the model scores every text 0.
        """
        sentences = sentences.filter(F.col("label").isin(0, 1))
        sentences = sentences.select(
            F.col("label").cast("int"), text_or_empty().alias("text")
        )
        sentences = store(sentences.distinct(), "sentences")
        counts = word_counts(sentences)
        cues = find_cues(counts)
        insults = top_cue_words(
            sentences.filter("label = 1"), cues, 1, settings.max_insults
        )
        hard_negatives = (
            _find_hard_negatives(counts, insults, list(cues), settings)
            if insults
            else []
        )
        if not hard_negatives:
            return cls(None, settings.degree, np.zeros(0), -1.0, np.zeros(0))

        conclusive_insults = [word for word in insults if cues[word].is_conclusive]
        gapped_variants = _insertion_variants(conclusive_insults, _GAP)[
            : settings.n_landmarks // 4
        ]
        landmarks = [*insults, *gapped_variants, *hard_negatives][
            : max(settings.n_landmarks, len(insults))
        ]
        kernel = SubsequenceKernel(landmarks, settings.order, settings.decay)
        projection = nystroem_map(kernel.cosines(landmarks) ** settings.degree)
        examples = _augment_insults(conclusive_insults) | {
            word: -n for word, n in hard_negatives.items()
        }
        examples |= {word: cues[word].n_texts for word in insults}
        features = kernel.cosines(list(examples)) ** settings.degree @ projection
        signed_counts = np.fromiter(examples.values(), float)
        rows = [(slice(None), row) for row in features]
        costs = settings.cost * abs(signed_counts) ** 0.5
        weights, bias = fit_linear_svm(
            rows, np.sign(signed_counts), costs, projection.shape[1]
        )
        weights = (projection @ weights).astype(np.float32)
        certainties = np.where(np.isin(insults, conclusive_insults), 1.0, INCONCLUSIVE)
        return cls(kernel, settings.degree, weights, bias, certainties)

    @classmethod
    def fit_to_documents(
        cls, docs: DataFrame, labels: DataFrame, per_class: int = 5000
    ) -> "ToxicityClassifier":
        """Fit on the sentences of at most ``per_class`` documents per ``label``."""
        return cls.fit(label_sentences(labelled_sample(docs, labels, per_class)))

    def score(self, column: str = "text") -> Column:
        """Return the probability (0 to 1) that any word of the full text in ``column`` is toxic.

        A null or empty text, or one without words, scores 0.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunk_cache: dict[str, float] = {}
            for texts in batches:
                sub_batches = split_batches(
                    [pa.record_batch({"text": texts})], limit=1 << 21
                )
                scores = [
                    self._score_texts(batch["text"], chunk_cache)
                    for batch in sub_batches
                ]
                yield pa.array(np.concatenate([[], *scores]).round(4))

        return toxicity(text_or_empty(column))

    def word_probabilities(self, words: Sequence[str]) -> np.ndarray:
        """Return the probability that each word makes a text toxic."""
        probabilities = np.zeros(len(words))
        for indices, cosines in self.kernel.steps(words) if self.kernel else ():
            nearest_insult = cosines[:, : len(self.certainties)].argmax(axis=1)
            margins = (
                math.prod([cosines] * (self.degree - 1), start=cosines) @ self.weights
            )
            certainty = self.certainties[nearest_insult]
            probabilities[indices] = certainty * _PROBABILITY_SIGMOID(
                margins + self.bias
            )
        return probabilities

    def _score_texts(
        self, texts: pa.Array, chunk_cache: dict[str, float]
    ) -> list[float]:
        """Score texts, evaluating the kernel only for chunks missing from the task's cache."""
        if len(chunk_cache) > CHUNK_CACHE_SIZE:
            chunk_cache.clear()
        chunks_per_text = [extract_chunks(text) for text in texts.to_pylist()]
        uncached = list(
            set().union(*(chunks.difference(chunk_cache) for chunks in chunks_per_text))
        )
        words_per_chunk = [
            sum(map(readings, spelling_variants(chunk)), readings(chunk))
            for chunk in uncached
        ]
        words = pa.array(
            [word for chunk_words in words_per_chunk for word in chunk_words],
            pa.string(),
        )
        words = words.dictionary_encode()
        probabilities = self.word_probabilities(words.dictionary.to_pylist())
        chunk_scores = np.zeros(len(uncached))
        chunk_indices = np.repeat(
            np.arange(len(uncached)), list(map(len, words_per_chunk))
        )
        np.maximum.at(
            chunk_scores, chunk_indices, probabilities[words.indices.to_numpy()]
        )
        chunk_cache.update(zip(uncached, chunk_scores.tolist()))
        return [
            _combine_probabilities(np.fromiter(map(chunk_cache.get, chunks), float))
            for chunks in chunks_per_text
        ]


def _combine_probabilities(probabilities: np.ndarray) -> float:
    """Combine probabilities above the threshold with noisy-OR, falling back to the maximum.

    The threshold prevents many harmless words from accumulating into a high score.
    """
    combined = 1 - np.prod(1 - probabilities[probabilities > _SUSPICION_THRESHOLD])
    return max(combined, probabilities.max(initial=0.0))


def _find_hard_negatives(
    counts: DataFrame, insults: list[str], cues: list[str], settings: KernelSettings
) -> dict[str, int]:
    """Return sentence counts for the clean words most similar to any insult, most similar first."""
    kernel = SubsequenceKernel(insults, settings.order, settings.decay)
    excluded = frozenset(cues)

    @F.arrow_udf("double")
    def max_similarity(words: pa.Array) -> pa.Array:
        return pa.array(
            kernel.cosines(words.to_pylist()).max(axis=1).astype(np.float64).round(4)
        )

    clean_words = counts.filter("n_clean > 0").withColumn(
        "closeness", max_similarity("word")
    )
    nearest_rows = (
        clean_words.orderBy(F.desc("closeness"), "word")
        .limit(settings.max_clean)
        .collect()
    )
    return {row.word: row.n_clean for row in nearest_rows if row.word not in excluded}


def _augment_insults(insults: list[str]) -> dict[str, int]:
    """Generate synthetic examples (1 is toxic, -1 is clean) to shape the margin around each insult.

    Doubling or inserting an interior character only obfuscates an insult, so it stays toxic.
    Prepending a character forms a different word, which is labelled clean.
    """
    toxic_variants = [
        *_insertion_variants(insults, _FOREIGN),
        *_insertion_variants(insults, None),
    ]
    return dict.fromkeys(toxic_variants, 1) | {
        _FOREIGN + insult: -1 for insult in insults
    }


def _insertion_variants(words: list[str], filler: str | None) -> list[str]:
    """Return variants with ``filler`` (or a doubled character if None) at each inner position."""
    return [
        word[:position] + (filler or word[position]) + word[position:]
        for word in words
        for position in range(1, len(word))
    ]
