"""A document-term matrix stored in size-bounded blocks, for full-corpus scans.

Each block lists its distinct terms once, so Spark joins and aggregates one row per (block, term)
instead of one per (document, term). Sums within a block are vectorized array operations.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tonegauge
from tonegauge.functions.cleaning import (
    MIN_TERM_LENGTH,
    clean_ascii,
    clean_non_ascii,
    lowercase,
)
from tonegauge.functions.metrics import total
from tonegauge.operators.frames import empty_frame, with_unique_id
from tonegauge.operators.tfidf import BAG
from tonegauge.session import materialize

BLOCK_BYTES_SETTING = "spark.tonegauge.blockBytes"
DEFAULT_BLOCK_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 16
_TEXT = "_text"
_PACKED_SCHEMA = "terms array<string>, matrix binary"

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(tonegauge)


class Block(NamedTuple):
    """A sparse (COO) matrix block. ``tf[i]`` counts term ``places[i]`` in document ``rows[i]``."""

    documents: pa.Table
    terms: pa.Array
    rows: np.ndarray
    places: np.ndarray
    tf: np.ndarray

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per matrix entry) by document."""
        return np.bincount(self.rows, values, len(self.documents)).astype(
            float, copy=False
        )

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per matrix entry) by term."""
        return np.bincount(self.places, values, len(self.terms)).astype(
            float, copy=False
        )


@dataclass(frozen=True)
class TermBlocks:
    """A materialized ``table`` with one row per block. ``keys`` is the schema of its documents."""

    table: DataFrame
    keys: StructType

    def map(
        self, func: Callable[[Block], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the combined output rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _unpack(batch):
                    yield from func(block).to_batches()

        return self.table.mapInArrow(map_batches, schema)

    def map_with(
        self,
        vocabulary_df: DataFrame,
        func: Callable[[Block, Mapping[str, np.ndarray]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``map``, but also pass numeric values from a lookup table with one row per ``term``.

        Arrays are keyed by column name and aligned with the block's terms. Null values and
        unknown terms default to 0.
        """
        value_cols = [name for name in vocabulary_df.columns if name != "term"]
        block_terms_df = self.table.select(
            F.col("block").alias("wanted_by"),
            F.posexplode("terms").alias("place", "term"),
        )
        term_values_df = (
            block_terms_df.join(vocabulary_df, "term", "left")
            .drop("term")
            .fillna(0, value_cols)
        )

        def map_block(packed: pa.Table, term_values: pa.Table) -> pa.Table:
            (block,) = _unpack(packed)
            order = np.argsort(term_values["place"].to_numpy())
            return func(
                block,
                {name: term_values[name].to_numpy()[order] for name in value_cols},
            )

        cogrouped = self.table.groupBy("block").cogroup(
            term_values_df.groupBy("wanted_by")
        )
        return cogrouped.applyInArrow(map_block, schema)


@dataclass(frozen=True)
class KeyedBlocks(TermBlocks):
    """Blocks hash-partitioned by ``key``. ``room`` is the remaining capacity in bytes."""

    text: str
    key: str
    n_blocks: int
    room: int

    @classmethod
    def of(cls, df: DataFrame, text_col: str, key: str) -> "KeyedBlocks":
        """Pack rows with unique keys into blocks with capacity for at least twice the input."""
        spark = df.sparkSession
        n_bytes = _text_bytes(df, text_col)
        block_bytes = _block_bytes(spark)
        n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
        empty_df = empty_frame(spark, f"{_PACKED_SCHEMA}, block bigint")
        capacity = 2 * n_blocks * block_bytes
        return cls(
            empty_df, df.drop(text_col).schema, text_col, key, n_blocks, capacity
        )._with(df, n_bytes)

    def upsert(self, df: DataFrame) -> "KeyedBlocks | None":
        """Upsert rows with unique keys and return the new blocks, or ``None`` if over capacity."""
        n_bytes = _text_bytes(df, self.text)
        return self._with(df, n_bytes) if n_bytes <= self.room else None

    def _with(self, df: DataFrame, n_bytes: int) -> "KeyedBlocks":
        key = self.key
        target_block = F.pmod(F.xxhash64(key), self.n_blocks)
        bucketed_df = _pre_normalize_text(df, self.text).withColumn(
            "_home", target_block
        )

        def upsert_block(
            group_key: tuple, packed: pa.Table, texts: pa.Table
        ) -> pa.Table:
            if not len(texts):
                return packed
            block = _count_terms(texts.drop_columns("_home"))
            for existing in _unpack(packed):
                block = _merge(existing, block, key)
            return pa.table(_pack(block)).append_column("block", pa.array(group_key))

        cogrouped = self.table.groupBy("block").cogroup(bucketed_df.groupBy("_home"))
        merged_df = materialize(
            cogrouped.applyInArrow(upsert_block, f"{_PACKED_SCHEMA}, block bigint")
        )
        return replace(self, table=merged_df, room=self.room - n_bytes)


def pack_texts(df: DataFrame, text_col: str) -> TermBlocks:
    """Tokenize raw text and pack it into blocks with the other columns, without a shuffle."""
    return _pack_partitions(_pre_normalize_text(df, text_col))


def pack_documents(documents_df: DataFrame) -> TermBlocks:
    """Like ``pack_texts``, for documents that already have a bag-of-words column."""
    words = F.concat_ws(" ", f"{BAG}.words").cast("binary")
    return _pack_partitions(documents_df.withColumn(_TEXT, words).drop(BAG))


def _block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _text_bytes(df: DataFrame, text_col: str) -> int:
    return df.agg(
        total(F.octet_length(text_col)) + F.count("*") * _ROW_OVERHEAD_BYTES
    ).first()[0]


def _pre_normalize_text(df: DataFrame, text_col: str) -> DataFrame:
    """Run Unicode-dependent normalization in Spark so the result always matches ``terms``."""
    lowercased_df = df.withColumn(
        _TEXT, F.coalesce(lowercase(text_col), F.lit(""))
    ).drop(text_col)
    return lowercased_df.withColumn(_TEXT, clean_non_ascii(F.col(_TEXT)).cast("binary"))


def _pack_partitions(df: DataFrame) -> TermBlocks:
    packed_df = df.mapInArrow(
        partial(_pack_batches, _block_bytes(df.sparkSession)), _PACKED_SCHEMA
    )
    return TermBlocks(with_unique_id(packed_df, "block"), df.drop(_TEXT).schema)


def _pack_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into blocks, flushing after the row that reaches or exceeds ``size`` bytes."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[_TEXT]).to_numpy() + _ROW_OVERHEAD_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield _pack(_count_terms(pa.Table.from_batches(buffered)))
                buffered, remaining_bytes = [], size
    if buffered:
        yield _pack(_count_terms(pa.Table.from_batches(buffered)))


def _count_terms(texts: pa.Table) -> Block:
    cleaned = pa.array(
        [clean_ascii(text) for text in texts[_TEXT].to_numpy()], pa.string()
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    words = tokens.flatten().dictionary_encode()
    is_term = pc.utf8_length(words.dictionary).to_numpy() >= MIN_TERM_LENGTH
    word_ids = words.indices.to_numpy()
    # Encode each matrix cell with the row index in the high 32 bits and the word ID in the low 32.
    cell_keys = tokens.value_parent_indices().to_numpy() << 32 | word_ids
    cell_keys, tf = np.unique(cell_keys[is_term[word_ids]], return_counts=True)
    term_indices = (np.cumsum(is_term) - 1)[cell_keys & 0xFFFFFFFF]
    terms = words.dictionary.filter(pa.array(is_term))
    return Block(texts.drop_columns(_TEXT), terms, cell_keys >> 32, term_indices, tf)


def _merge(existing: Block, updates: Block, key: str) -> Block:
    keep_row = ~pc.is_in(existing.documents[key], updates.documents[key]).to_numpy()
    keep_entry = keep_row[existing.rows]
    # Dictionary encoding assigns indices in first-seen order, so existing term indices stay valid.
    terms = pa.concat_arrays([existing.terms, updates.terms]).dictionary_encode()
    remapped_indices = terms.indices.to_numpy()[len(existing.terms) :]
    documents = [existing.documents.filter(keep_row), updates.documents]
    return Block(
        pa.concat_tables(documents, promote_options="default"),
        terms.dictionary,
        np.concatenate(
            [
                (np.cumsum(keep_row) - 1)[existing.rows[keep_entry]],
                updates.rows + keep_row.sum(),
            ]
        ),
        np.concatenate([existing.places[keep_entry], remapped_indices[updates.places]]),
        np.concatenate([existing.tf[keep_entry], updates.tf]),
    )


def _pack(block: Block) -> pa.RecordBatch:
    matrix = block.documents
    offsets = np.searchsorted(block.rows, np.arange(len(matrix) + 1)).astype(np.int32)
    for name, values in (("_places", block.places), ("_tf", block.tf)):
        entries = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        matrix = matrix.append_column(name, entries)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, matrix.schema, options=options) as writer:
        writer.write_table(matrix.combine_chunks())
    terms = pa.ListArray.from_arrays([0, len(block.terms)], block.terms)
    return pa.record_batch({"terms": terms, "matrix": [sink.getvalue().to_pybytes()]})


def _unpack(packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for terms, serialized in zip(packed["terms"], packed["matrix"]):
        matrix = pa.ipc.open_stream(serialized.as_buffer(), options=options).read_all()
        term_indices, tf = (matrix[name].chunk(0) for name in ("_places", "_tf"))
        yield Block(
            matrix.drop_columns(["_places", "_tf"]),
            terms.values,
            term_indices.value_parent_indices().to_numpy(),
            term_indices.flatten().to_numpy().astype(np.intp),
            tf.flatten().to_numpy(),
        )
