"""Compute exact per-document token counts without tokenizing whole documents.

Each document is reduced to its pre-token frequencies. Subword pieces are counted once per distinct
pre-token and joined to those frequencies, and the products are summed. Token ids are not stored.

The join is split in two to handle skew. The most frequent pre-tokens are hot keys that account for
most rows, so they are joined map-side against a bounded lookup table sent to every task. The
remaining frequencies are shuffled and sorted by pre-token, then counted within each partition.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.blocks import split_batches
from tonegauge.llm.corpus import Corpus
from tonegauge.llm.vocabularies import Vocabulary

COMMON_PRE_TOKENS = 1 << 18
# Sample size for finding the most frequent pre-tokens. The sample never affects token counts.
SAMPLE_BYTES = 64 << 20

_COMMON_MAX_BYTES = 32
_BATCH_BYTES = 1 << 22


def count_tokens(
    docs: DataFrame | Corpus, vocabulary: Vocabulary, n_common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Null text is treated as empty and has no tokens. Text is never truncated. See ``Corpus.of`` for
    null and duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    corpus = Corpus.of(docs)
    common = _build_common_pre_token_lookup(corpus, vocabulary, n_common)
    partial_counts = corpus.texts.mapInArrow(
        partial(_join_common, vocabulary, common),
        "doc_id bigint, pre_token string, n bigint, n_bytes bigint",
    )
    # Subtotal rows have a null pre-token, so partition them by document id instead.
    partition_key = F.coalesce("pre_token", F.col("doc_id").cast("string"))
    token_counts = (
        partial_counts.repartition(partition_key)
        .sortWithinPartitions("pre_token")
        .mapInArrow(
            partial(_join_rare, vocabulary), "doc_id bigint, n bigint, n_bytes bigint"
        )
    )
    return token_counts.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
    )


def _build_common_pre_token_lookup(
    corpus: Corpus, vocabulary: Vocabulary, n_common: int
) -> pa.Table:
    """Build a lookup table of ``n_pieces`` for up to ``n_common`` short, frequent pre-tokens."""
    sample = corpus.texts.sample(
        min(1.0, SAMPLE_BYTES / max(corpus.n_bytes, 1)), seed=0
    )
    counts = sample.mapInArrow(
        partial(_count_document_frequencies, vocabulary), "pre_token string, n bigint"
    )
    totals = counts.groupBy("pre_token").agg(F.sum("n").alias("n"))
    candidates = totals.filter(
        (F.octet_length("pre_token") <= _COMMON_MAX_BYTES) & (F.col("n") > 1)
    )
    common = (
        candidates.orderBy(F.desc("n")).limit(n_common).select("pre_token").toArrow()
    )
    n_pieces = vocabulary.load().count_pieces(common["pre_token"].to_pylist())
    return common.append_column(
        "n_pieces", pa.array(n_pieces, pa.int64())
    ).combine_chunks()


def _count_pre_tokens(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, np.ndarray]]:
    """Yield each batch with its per-document counts as (row index, pre-token, frequency) arrays."""
    tokenizer = None
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        tokenizer = tokenizer or vocabulary.load()
        counters = [
            Counter(tokenizer.pre_tokens(text)) for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(counters)), [len(counter) for counter in counters]
        )
        pre_tokens = pa.array(list(chain.from_iterable(counters)), pa.string())
        counts = np.fromiter(
            chain.from_iterable(counter.values() for counter in counters), np.int64
        )
        yield batch, row_indices, pre_tokens, counts


def _count_document_frequencies(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, pre_tokens, _ in _count_pre_tokens(vocabulary, batches):
        yield pa.record_batch(
            pre_tokens.value_counts().flatten(), names=["pre_token", "n"]
        )


def _join_common(
    vocabulary: Vocabulary, common: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document token subtotals for common pre-tokens and frequencies for the rest."""
    column_names = ["doc_id", "pre_token", "n", "n_bytes"]
    for batch, row_indices, pre_tokens, counts in _count_pre_tokens(
        vocabulary, batches
    ):
        n_pieces = common["n_pieces"].take(pc.index_in(pre_tokens, common["pre_token"]))
        subtotals = np.zeros(len(batch), np.int64)
        np.add.at(subtotals, row_indices, n_pieces.fill_null(0).to_numpy() * counts)
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        doc_ids = batch["doc_id"]
        rare_indices = np.flatnonzero(n_pieces.is_null().to_numpy())
        yield pa.record_batch(
            [doc_ids, pa.nulls(len(doc_ids), pa.string()), subtotals, n_bytes],
            column_names,
        )
        rare_columns = [
            doc_ids.take(row_indices[rare_indices]),
            pre_tokens.take(rare_indices),
            counts[rare_indices],
        ]
        yield pa.record_batch(
            [*rare_columns, pa.nulls(len(rare_indices), pa.int64())], column_names
        )


def _join_rare(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert frequencies sorted by pre-token into token counts, passing subtotals through."""
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or vocabulary.load()
        encoded = batch["pre_token"].dictionary_encode()
        n_pieces = pa.array(
            tokenizer.count_pieces(encoded.dictionary.to_pylist()), pa.int64()
        )
        n_tokens = pc.multiply(batch["n"], n_pieces.take(encoded.indices).fill_null(1))
        yield batch.select(["doc_id", "n_bytes"]).add_column(1, "n", n_tokens)
