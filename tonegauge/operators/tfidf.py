"""Term counts and TF-IDF weights over an uncapped vocabulary.

*Documents* are rows with a bag-of-words column, ``bag``. Their other columns must form a unique
key and should be narrow, because they are repeated on every exploded term row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.cleaning import terms
from tonegauge.operators.joins import TermIndex

BAG = "bag"


def tokenize_documents(df: DataFrame, text_col: str, *keys: Column | str) -> DataFrame:
    """Return each row's ``keys`` with a bag of words built from ``text_col``.

    The bag holds the sorted ``words`` and ``ends``, the last index of each run of equal words.
    Counting within the row avoids shuffling every token in the corpus.
    """
    words = F.col(BAG)
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda i: F.get(words, i) != F.coalesce(F.get(words, i + 1), F.lit("")),
    )
    tokenized_df = df.select(*keys, F.sort_array(terms(text_col)).alias(BAG))
    return tokenized_df.withColumn(
        BAG, F.struct(words.alias("words"), run_ends.alias("ends"))
    )


def document_keys(documents_df: DataFrame) -> list[str]:
    """Return the names of all columns except ``bag``."""
    return [name for name in documents_df.columns if name != BAG]


def token_count() -> Column:
    """Return the number of tokens in a document, including repeats."""
    return F.size(f"{BAG}.words")


def explode_terms(documents_df: DataFrame) -> DataFrame:
    """Explode documents into ``term`` and ``tf`` rows. Both are null for an empty document."""
    runs_df = documents_df.select(
        "*", F.posexplode_outer(f"{BAG}.ends").alias("_run", "_end")
    )
    return runs_df.select(
        *document_keys(documents_df),
        F.expr(f"get({BAG}.words, _end) AS term"),
        F.expr(f"bigint(_end - coalesce(get({BAG}.ends, _run - 1), -1)) AS tf"),
    )


def term_counts(documents_df: DataFrame) -> DataFrame:
    """Return the sparse document-term matrix, omitting documents without terms."""
    # A plain explode would make the optimizer add a filter that tokenizes each text again.
    return explode_terms(documents_df).filter(F.col("tf").isNotNull())


def smoothed_idf(doc_freq: Column, n_documents: int) -> Column:
    """Compute ``ln((1 + N) / (1 + df)) + 1``, or null if the term appears in no document."""
    return F.when(doc_freq > 0, F.log((1 + n_documents) / (1 + doc_freq)) + 1)


def idf_fit(documents_df: DataFrame) -> DataFrame:
    """Build the vocabulary (``term``, ``doc_freq``, ``idf``). Empty documents count toward N."""
    doc_freq_df = (
        term_counts(documents_df).groupBy("term").agg(F.count("*").alias("doc_freq"))
    )
    return doc_freq_df.withColumn(
        "idf", smoothed_idf(F.col("doc_freq"), documents_df.count())
    )


def squared_weight(idf_col: str = "idf") -> Column:
    """Return a term's contribution to the squared L2 norm of its document's raw TF-IDF vector."""
    return F.expr(f"(tf * {idf_col}) * (tf * {idf_col})")


def with_vector_lengths(
    documents_df: DataFrame,
    vocabulary: TermIndex,
    key: str,
    norm_cols: Mapping[str, str],
) -> DataFrame:
    """Add L2 norms to materialized documents. ``norm_cols`` maps output names to IDF columns.

    Joining the norms back on ``key`` shuffles one row per document instead of one per term.
    Documents without terms are dropped.
    """
    squared_weights = {
        name: squared_weight(idf_col) for name, idf_col in norm_cols.items()
    }
    sums_df = vocabulary.sums(
        term_counts(documents_df.select(key, BAG)), squared_weights
    )
    return documents_df.join(
        sums_df.withColumns({name: F.sqrt(name) for name in norm_cols}), key
    )


def tfidf(documents_df: DataFrame, vocabulary: TermIndex, key: str) -> DataFrame:
    """Return one row of ``term`` and ``weight`` per materialized document and known term.

    Out-of-vocabulary terms are dropped before the weights are L2-normalized.
    """
    with_norms_df = with_vector_lengths(
        documents_df, vocabulary, key, {"length": "idf"}
    )
    known_terms_df = vocabulary.attach(term_counts(with_norms_df)).filter(
        F.col("idf").isNotNull()
    )
    weight = F.col("tf") * F.col("idf") / F.col("length")
    return known_terms_df.select(
        *document_keys(documents_df), "term", weight.alias("weight")
    )
