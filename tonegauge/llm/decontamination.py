"""Detect benchmark contamination in training documents, including edited copies.

Benchmark word n-grams that are rare in the corpus serve as seeds. When a document contains an
item's seeds, the surrounding passage is aligned with the item using Smith-Waterman, which tolerates
word substitutions, insertions and deletions. Case and punctuation are ignored.

The benchmark is processed in blocks of bounded size, each joined to the documents map-side. The
corpus is never shuffled, so even an item quoted in a third of the documents causes no skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.alignment import GAP, MATCH, align
from tonegauge.llm.arrays import HashKeySet, expand_group_indices, hash_ngrams, runs
from tonegauge.llm.blocks import TextBlock, Words, split_batches
from tonegauge.llm.corpus import Corpus, compute_num_partitions, store
from tonegauge.operators.frames import union_all

BENCHMARK_BLOCK_BYTES = 16 << 20

_MATCH_COLUMNS = ("doc_id", "item_id", "item_words", "score", "start_word", "end_word")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a passage to a benchmark item.

    A seed is an n-gram of ``seed_words`` words whose corpus frequencies multiply to at most
    ``seed_chance``. The rarer half of an item's n-grams are always seeds, so heavily copied items
    still have some.

    An alignment is a match if it reaches ``min_similarity`` of the item's maximum score, or the
    score of ``enough_words`` verbatim words. It must also reach the score of ``min_words`` verbatim
    words, so shorter items never match.
    """

    seed_words: int = 3
    seed_chance: float = 1e-9
    min_similarity: float = 0.5
    enough_words: int = 13
    min_words: int = 6

    def required_score(self, item_length: int) -> float:
        """Return the minimum score needed to match an item of ``item_length`` words."""
        required_words = min(self.min_similarity * item_length, self.enough_words)
        return MATCH * max(required_words, self.min_words)


def find_benchmark_matches(
    docs: DataFrame | Corpus,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each document's best match, if any, for each benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``item_id``, ``item_words``, ``score``, ``start_word``, ``end_word``
    (zero-based word offsets of the passage in the document) and ``similarity`` (1 for a complete
    verbatim copy). Null and empty texts never match, items are deduplicated, and items without an
    id are reported with a null ``item_id``. See ``Corpus.of`` for null and duplicate document ids.
    """
    texts = Corpus.of(docs).texts
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = store(items.filter("text is not null").distinct(), "benchmark")
    n_blocks = compute_num_partitions(
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0, block_bytes
    )
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    matches = union_all(
        store(
            _find_block_matches(
                texts, items.filter(block == block_id).toArrow(), rules
            ),
            "leaks",
        )
        for block_id in range(n_blocks)
    )
    return matches.withColumn(
        "similarity", F.col("score") / (MATCH * F.col("item_words"))
    )


def contamination_report(
    docs: DataFrame | Corpus,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Summarize benchmark matches with one row per document.

    Columns: ``doc_id``, ``contaminated``, ``n_items`` (items matched), and the best match's
    ``similarity`` (0 if none), ``item_id``, ``start_word`` and ``end_word`` (null if none).
    """
    corpus = Corpus.of(docs)
    best_match = F.max(F.struct("similarity", "item_id", "start_word", "end_word"))
    matches = find_benchmark_matches(corpus, benchmark, rules).groupBy("doc_id")
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    report = corpus.rows.select("doc_id").join(matches, "doc_id", "left")
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    report = report.select("doc_id", contaminated, "n_items", "closest.*")
    return report.fillna({"n_items": 0, "similarity": 0.0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving the schema."""
    corpus = Corpus.of(docs)
    return corpus.without(find_benchmark_matches(corpus, benchmark, rules))


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase texts and split on whitespace and ASCII, Latin-1, general or CJK punctuation.

    Each Chinese or Japanese character is a separate word.
    """
    texts = pc.utf8_lower(texts)
    block = TextBlock(texts)
    if (block.data >= 0xE3).any():
        cjk_pattern = (
            r"([\p{Han}\p{Hiragana}\p{Katakana}])|[\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
        )
        block = TextBlock(pc.replace_substring_regex(texts, cjk_pattern, r" \1 "))
    data = block.data
    in_word = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    latin_punctuation = np.flatnonzero(data == 0xC2)
    general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    for starts, n_bytes in ((latin_punctuation, 2), (general_punctuation, 3)):
        in_word[np.minimum(starts[:, None] + np.arange(n_bytes), len(data) - 1)] = False
    return block.words(in_word)


class _SeedIndex:
    """Word hashes for one block of benchmark items, with an inverted index from seed to items."""

    def __init__(
        self,
        item_ids: list,
        words: Words,
        frequencies: np.ndarray,
        rules: ContaminationRules,
    ):
        self._item_ids, self._rules = item_ids, rules
        self._words = words.hashes()
        self._offsets = words.offsets
        positions, items = _ngram_positions(words, rules.seed_words)
        probs = np.prod(
            [frequencies[positions + offset] for offset in range(rules.seed_words)],
            axis=0,
        )
        positions, items, probs = (
            values[probs > 0] for values in (positions, items, probs)
        )
        rarest_first, (_, ngram_counts) = np.lexsort((probs, items)), runs(items)
        item, rank = expand_group_indices(ngram_counts)
        is_rare = (probs[rarest_first] <= rules.seed_chance) | (
            2 * rank < ngram_counts[item]
        )
        seeds = rarest_first[is_rare]
        hashes = hash_ngrams(self._words, rules.seed_words)[positions[seeds]]
        by_hash = np.lexsort((items[seeds], hashes))
        hashes, items = hashes[by_hash], items[seeds][by_hash]
        distinct, _ = runs(hashes, items)
        self._seeds = HashKeySet(hashes)
        self._seed_items = items[distinct]
        self._first_item, self._n_items = runs(hashes[distinct])

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the benchmark matches found in batches of ``doc_id`` and ``text``."""
        for batch in split_batches(batches):
            if matches := list(self._copies(batch)):
                columns = [pa.array(values, pa.int64()) for values in zip(*matches)]
                yield pa.record_batch(columns, names=_MATCH_COLUMNS)

    def _copies(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        words = tokenize_words(batch["text"])
        hashes = words.hashes()
        docs, items, positions = self._seed_hits(words, hashes)
        for start, count in zip(*runs(docs, items)):
            doc, item = docs[start], items[start]
            item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
            doc_words = hashes[words.offsets[doc] : words.offsets[doc + 1]]
            hits = positions[start : start + count] - words.offsets[doc]
            min_score = self._rules.required_score(len(item_words))
            if best := _find_best_alignment(item_words, doc_words, hits, min_score):
                yield batch["doc_id"][doc].as_py(), self._item_ids[item], len(
                    item_words
                ), *best

    def _seed_hits(self, words: Words, hashes: np.ndarray):
        """Return the document, item and word position of each seed hit, sorted by those keys."""
        positions, docs = _ngram_positions(words, self._rules.seed_words)
        found, seeds = self._seeds.find(
            hash_ngrams(hashes, self._rules.seed_words)[positions]
        )
        hit_indices, item_offsets = expand_group_indices(self._n_items[seeds])
        items = self._seed_items[self._first_item[seeds][hit_indices] + item_offsets]
        docs = docs[found][hit_indices]
        positions = positions[found][hit_indices]
        order = np.lexsort((positions, items, docs))
        return docs[order], items[order], positions[order]


def _find_block_matches(
    texts: DataFrame, items: pa.Table, rules: ContaminationRules
) -> DataFrame:
    words = tokenize_words(items["text"].combine_chunks())
    frequencies = _corpus_frequencies(texts, words.hashes())
    index = _SeedIndex(items["item_id"].to_pylist(), words, frequencies, rules)
    return texts.mapInArrow(
        index.search, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )


def _corpus_frequencies(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``hashes``."""
    vocabulary = HashKeySet(hashes)
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, vocabulary), "word bigint, n bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary.keys) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return counts[vocabulary.find(hashes)[1]] / max(counts.sum(), 1)


def _count_words(
    vocabulary: HashKeySet, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's words by vocabulary index, with a final out-of-vocabulary bucket."""
    counts = np.zeros(len(vocabulary.keys) + 1, np.int64)
    for batch in split_batches(batches):
        hashes = np.sort(tokenize_words(batch["text"]).hashes())
        starts, lengths = runs(hashes)
        found, indices = vocabulary.find(hashes[starts])
        counts[indices] += lengths[found]
        counts[-1] += len(hashes) - lengths[found].sum()
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"word": seen, "n": counts[seen]})


def _ngram_positions(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start position and text index. N-grams never cross text boundaries."""
    text_indices, local_offsets = expand_group_indices(
        np.maximum(words.counts() - n + 1, 0)
    )
    return words.offsets[text_indices] + local_offsets, text_indices


def _find_best_alignment(
    item: np.ndarray, document: np.ndarray, hits: np.ndarray, min_score: float
) -> tuple[int, int, int] | None:
    """Return the best alignment near ``hits`` as (score, start, end), or None if below ``min_score``."""
    # No alignment with a positive score extends further than this from any of its words.
    max_span = len(item) * (1 + MATCH // GAP)
    best = None
    for cluster in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * max_span) + 1):
        offset = max(int(cluster[0]) - max_span, 0)
        passage = document[offset : cluster[-1] + max_span]
        if MATCH * np.isin(item, passage).sum() >= min_score:
            score, start, end = align(item, passage)
            if score >= min_score:
                best = (score, offset + start, offset + end)
                min_score = score + 1
    return best
