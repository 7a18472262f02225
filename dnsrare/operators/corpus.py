"""The topic model's corpus: weighted (client, word) counts, dictionaries, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.operators.joins import broadcast_if_small
from dnsrare.operators.ranking import dense_ids
from dnsrare.schema import WORD_ERROR

# Average bytes of one word-dictionary row, for the broadcast size check.
_WORD_ROW_BYTES = 64


def client_word_counts(worded: DataFrame) -> DataFrame:
    """(ip_dst, word, n): summed weights per client and word, word_error and
    null clients left out.  Partial aggregation collapses a hot client early."""
    return (
        worded.filter((F.col("word") != WORD_ERROR) & F.col("ip_dst").isNotNull())
        .groupBy("ip_dst", "word")
        .agg(F.sum("weight").cast("long").alias("n"))
    )


def word_dictionary(counts: DataFrame) -> DataFrame:
    """(word, word_id): 0-based position of each distinct word in code-point order."""
    return dense_ids(counts.select("word"), "word", "word_id", id_type="int")


def document_dictionary(counts: DataFrame) -> DataFrame:
    """(doc, doc_id): dense 0-based ids of the distinct clients."""
    return dense_ids(counts.select(F.col("ip_dst").alias("doc")), "doc", "doc_id", id_type="long")


def corpus_encode(counts: DataFrame, docs: DataFrame, words: DataFrame,
                  vocabulary_size: int | None = None) -> DataFrame:
    """(doc_id, word_id, n).  The client dictionary grows with the data and is
    joined with a shuffle; the vocabulary is broadcast when its size allows."""
    if vocabulary_size is None:
        vocabulary_size = words.count()
    words_side = broadcast_if_small(words, vocabulary_size, _WORD_ROW_BYTES)
    return (
        counts.join(docs, counts["ip_dst"] == docs["doc"])
        .join(words_side, "word")
        .select("doc_id", "word_id", "n")
    )


def corpus_vectors(counts: DataFrame, words: DataFrame, vocabulary_size: int | None = None) -> DataFrame:
    """One sparse vector per client: (doc, size, indices ascending, counts)."""
    if vocabulary_size is None:
        vocabulary_size = words.count()
    words_side = broadcast_if_small(words, vocabulary_size, _WORD_ROW_BYTES)
    entries = counts.join(words_side, "word").select(
        F.col("ip_dst").alias("doc"), F.struct("word_id", "n").alias("e")
    )
    return (
        entries.groupBy("doc")
        .agg(F.array_sort(F.collect_list("e")).alias("es"))
        .select(
            "doc",
            F.lit(int(vocabulary_size)).cast("int").alias("size"),
            F.transform("es", lambda e: e["word_id"]).alias("indices"),
            F.transform("es", lambda e: e["n"]).alias("counts"),
        )
    )
