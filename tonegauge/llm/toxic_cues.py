"""Extract toxic cue words from labelled texts and derive sentence labels from document labels."""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.blocks import split_batches
from tonegauge.llm.corpus import store, text_or_empty
from tonegauge.operators.frames import repartition_small_scan

# Longer words are split into overlapping windows of this many characters.
WINDOW = 24
MAX_CUES = 1 << 16
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A cue is conclusive if at least this many toxic texts contain it and no clean text has its stem.
MIN_CONCLUSIVE_TEXTS = 10

_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_LETTERS = re.compile(r"[^\W_]+")
_SPELLED_OUT = re.compile(r" [^\W_](?: [^\W_]){3,}(?![^\W_])")
_REPEATED_LETTERS = re.compile(r"([^\W\d_])\1{2,}")
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_LEET_SUBSTITUTIONS |= {"!": "i", "$": "s", "@": "a"}
_LEET_TRANSLATION_TABLES = (
    str.maketrans(_LEET_SUBSTITUTIONS),
    str.maketrans(_LEET_SUBSTITUTIONS | {"1": "l"}),
)
_OBFUSCATION_PATTERN = re.compile(rf"[{''.join(_LEET_SUBSTITUTIONS)}]|(.)\1\1")


class Cue(NamedTuple):
    """A word that occurs almost exclusively in toxic texts. Rank 0 is the most discriminative."""

    rank: int
    stem: str
    n_texts: int
    is_conclusive: bool


def extract_chunks(text: str) -> set[str]:
    """Return lowercased whitespace-delimited chunks, plus spaced-out words such as "w o r d"."""
    text = text.lower()
    return {
        *text.split(),
        *(letters.strip() for letters in _SPELLED_OUT.findall(f" {text}")),
    }


def readings(chunk: str) -> list[str]:
    """Return a chunk's alphanumeric runs and their concatenation, to catch e.g. "id.i.ot"."""
    if len(chunk) <= WINDOW and chunk.isalnum():
        return [chunk]
    parts = _LETTERS.findall(chunk)
    parts += ["".join(parts)] if len(parts) > 1 else []
    if len(chunk) <= WINDOW:
        return parts
    stride = WINDOW // 2
    return [
        part[start : start + WINDOW]
        for part in parts
        for start in range(0, max(len(part) - stride, 1), stride)
    ]


def spelling_variants(chunk: str) -> set[str]:
    """Return variants with repeated letters collapsed ("stuuupid") and leetspeak decoded ("id1ot").

    Leetspeak is decoded only if at least half the characters are letters, which leaves numbers
    and codes unchanged. Trailing exclamation marks are treated as punctuation.
    """
    if not _OBFUSCATION_PATTERN.search(chunk):
        return set()
    variants = {chunk}
    if _REPEATED_LETTERS.search(chunk):
        variants |= {
            _REPEATED_LETTERS.sub(replacement, chunk)
            for replacement in (r"\1", r"\1\1")
        }
    word = chunk.rstrip("!")
    if len(word) <= WINDOW and not _LEET_SUBSTITUTIONS.keys().isdisjoint(word):
        if 2 * sum(map(str.isalpha, word)) >= len(word):
            variants |= {
                variant.rstrip("!").translate(table)
                for variant in variants
                for table in _LEET_TRANSLATION_TABLES
            }
    return variants - {chunk}


def extract_words(text: str) -> set[str]:
    """Return the distinct candidate words from all chunks of a text."""
    return {word for chunk in extract_chunks(text) for word in readings(chunk)}


def label_sentences(docs: DataFrame, cues_per_document: int = 4) -> DataFrame:
    """Derive labelled sentences (``label``, ``text``) from document-level labels.

    All sentences of a clean document are labelled clean. The stems of each toxic document's top
    cues are pooled, and a sentence of a toxic document is labelled toxic if it contains a cue with
    any of those stems. The remaining sentences are ambiguous and are dropped.
    """
    docs = repartition_small_scan(
        docs.select("label", text_or_empty().alias("text")), "text"
    )
    cues = find_cues(word_counts(docs))
    top_words = top_cue_words(
        docs.filter("label = 1"), cues, cues_per_document, MAX_CUES
    )
    stems = {cues[word].stem for word in top_words}
    toxic_words = frozenset(word for word, cue in cues.items() if cue.stem in stems)

    @F.arrow_udf("boolean")
    def has_cue(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                not toxic_words.isdisjoint(extract_words(text))
                for text in texts.to_pylist()
            ]
        )

    sentences = docs.withColumn("text", F.explode(F.split("text", _SENTENCE_END)))
    return sentences.filter("label = 0").union(
        sentences.filter("label = 1").filter(has_cue("text"))
    )


def word_counts(labelled_df: DataFrame) -> DataFrame:
    """Count the toxic (``label`` 1) and clean (``label`` 0) texts that contain each ``word``."""

    def explode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=1 << 21):
            word_lists = [
                list(extract_words(text)) for text in batch["text"].to_pylist()
            ]
            word_lists = pa.array(word_lists, pa.list_(pa.string()))
            labels = batch["label"].take(word_lists.value_parent_indices())
            yield pa.record_batch({"word": word_lists.flatten(), "label": labels})

    by_word = labelled_df.mapInArrow(explode_words, "word string, label int").groupBy(
        "word"
    )
    n_toxic = F.count_if(F.col("label") == 1)
    n_clean = F.count_if(F.col("label") == 0)
    return store(
        by_word.agg(n_toxic.alias("n_toxic"), n_clean.alias("n_clean")), "word-counts"
    )


def find_cues(counts: DataFrame) -> dict[str, Cue]:
    """Select up to ``MAX_CUES`` entries of ``word_counts`` whose word or stem indicates toxicity.

    A stem aggregates the counts of all words with that prefix, so a rare form of an insult is
    detected through its more common forms.
    """
    word = F.col("word")
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    prefixes = (
        F.when(F.length(word) > n, F.left(word, F.lit(n))) for n in STEM_LENGTHS
    )
    all_stems = F.array(F.concat(word, F.lit(" ")), *prefixes)
    stemmed = counts.withColumn("stem", F.explode(all_stems)).dropna(subset="stem")
    stems = stemmed.groupBy("stem")
    stems = stems.agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n_clean).alias("n_clean"))
    stems = store(stems, "stem-counts")
    toxic_stems = stems.filter(
        (n_toxic >= _min_significant_count(stems)) & (n_toxic >= 5 * n_clean)
    )
    evidence = F.struct((n_toxic - 3 * n_clean).alias("strength"), n_clean, "stem")
    candidates = (
        stemmed.filter(n_toxic > 2 * n_clean)
        .join(toxic_stems.select("stem", evidence.alias("evidence")), "stem")
        .groupBy("word", "n_toxic")
        .agg(F.max("evidence").alias("evidence"))
        .select("word", "n_toxic", "evidence.*")
        .orderBy(F.desc("strength"), F.desc("n_toxic"), "word")
    )
    is_conclusive = (n_toxic >= MIN_CONCLUSIVE_TEXTS) & (n_clean == 0)
    ranked_rows = (
        candidates.limit(MAX_CUES)
        .select(word, "stem", n_toxic, is_conclusive)
        .collect()
    )
    return {row.word: Cue(rank, *row[1:]) for rank, row in enumerate(ranked_rows)}


def top_cue_words(
    texts: DataFrame, cues: Mapping[str, Cue], cues_per_text: int, n: int
) -> list[str]:
    """Return the ``n`` words that most often rank among a text's top ``cues_per_text`` cues."""
    ranks = {word: cue.rank for word, cue in cues.items()}

    @F.arrow_udf("array<string>")
    def select_top_cues(batch: pa.Array) -> pa.Array:
        matched_cues = (
            ranks.keys() & extract_words(text) for text in batch.to_pylist()
        )
        top_cues = [
            sorted(words, key=ranks.get)[:cues_per_text] for words in matched_cues
        ]
        return pa.array(top_cues, pa.list_(pa.string()))

    cue_counts = (
        texts.select(F.explode_outer(select_top_cues("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in cue_counts.dropna()
        .orderBy(F.desc("count"), "word")
        .limit(n)
        .collect()
    ]


def _min_significant_count(stems: DataFrame) -> int:
    """Return the lowest count at which under 20% of toxic-only stems are expected by chance."""
    n_toxic = F.col("n_toxic")
    n_total = F.col("n_toxic") + F.col("n_clean")
    by_count = stems.groupBy(F.least(n_total, F.lit(64)))
    histogram = by_count.agg(
        F.count("*"), F.count_if(n_total == n_toxic), F.sum(n_toxic), F.sum(n_total)
    )
    histogram = histogram.collect()
    toxic_rate = sum(row[3] for row in histogram) / max(
        sum(row[4] for row in histogram), 1
    )
    significant_counts = (
        n
        for n, n_stems, n_toxic_only, *_ in histogram
        if n > 1 and 5 * n_stems * toxic_rate**n < n_toxic_only
    )
    return min(significant_counts, default=2)
