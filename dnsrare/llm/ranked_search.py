"""The best documents for each query text, ranked by their rare common terms.

Documents become short rows of the query terms they hold.  Every task turns its
share of them into one list per term, sorted by impact, that is by what the term
adds to a document's score.  A query reads its lists from the top.  A document met
in one list is looked up in all others, so its whole score is known at once.
Each list keeps its best position: the last one up to which all of its documents
have been met, in this list or another.  No other document can score more than
the impacts at the best positions together; once that is below the lowest score
still listed, the search ends.  The best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.llm.wordhash import split_words, text_slices
from dnsrare.session import scratch_path
from dnsrare.tables import read_table

BEST = 50
# Query texts are searched in groups of about this many bytes, which bounds what is broadcast.
QUERY_BYTES = 1 << 24
# Terms of documents that a task turns into lists at a time.
_POSTINGS = 1 << 22
_FIRST_READ = 64

_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _TERM_BYTES[_low:_high] = np.arange(_low, _high)
_TERM_BYTES[65:91] += 32


def term_words(texts: pa.Array):
    """Terms of texts: runs of ASCII letters, digits and all characters beyond ASCII; only A-Z lose their case."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] > offsets[0]:
        data = _TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0]))]
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    return split_words(texts)


def _held_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """doc_id, number of terms, and the vocabulary's terms in it with their counts, for texts with any term."""
    def count(batches):
        known = vocabulary.value
        for batch in batches:
            for piece in text_slices(batch):
                words = term_words(piece.column("text"))
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                there = known[at] == words.hashes
                held, times = np.unique(words.text_of()[there] * len(known) + at[there], return_counts=True)
                edges = pa.array(np.searchsorted(held, np.arange(len(piece) + 1) * len(known)).astype(np.int32))
                counts = words.counts()
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(counts),
                     pa.ListArray.from_arrays(edges, pa.array((held % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int64)))],
                    ["doc_id", "n", "terms", "times"]).filter(pa.array(counts > 0))

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


class ImpactLists:
    """For every term, its documents (numbered from 0) by falling impact, and the impacts by document."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        doc, term, impact = (x[impact > 0] for x in (doc, term, impact))
        self.n_docs = n_docs
        order = np.lexsort((doc, term))
        self.doc, self.impact = doc[order], impact[order]
        order = np.lexsort((doc, -impact, term))
        self.ranked, self.falling = doc[order], impact[order]
        self.edges = np.searchsorted(np.sort(term), np.arange(n_terms + 1))

    def score(self, terms: list[int], docs: np.ndarray) -> np.ndarray:
        """Whole scores of documents, by direct access to each term's list."""
        total = np.zeros(len(docs), np.int64)
        for term in terms:
            a, b = self.edges[term], self.edges[term + 1]
            at = np.minimum(a + np.searchsorted(self.doc[a:b], docs), b - 1)
            total += np.where(self.doc[at] == docs, self.impact[at], 0)
        return total

    def best(self, terms: list[int], k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best, and their scores; only scores of at least ``least`` matter.

        All documents that tie with the k-th are returned.
        """
        terms = [t for t in terms if self.edges[t] < self.edges[t + 1]]
        met = np.zeros(self.n_docs, bool)
        position = {t: int(self.edges[t]) for t in terms}   # the first place not yet met
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, _FIRST_READ
        while terms:
            read = np.concatenate([self.ranked[self.edges[t] + depth:min(self.edges[t] + depth + step, self.edges[t + 1])] for t in terms])
            new = np.unique(read[~met[read]])
            met[new] = True
            docs, scores = np.append(docs, new), np.append(scores, self.score(terms, new))
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            keep = scores >= least
            docs, scores = docs[keep], scores[keep]
            most = 0
            for t in terms:
                at, end, ahead = position[t], int(self.edges[t + 1]), step
                while at < end:
                    unmet = ~met[self.ranked[at:min(at + ahead, end)]]
                    if unmet.any():
                        at += int(unmet.argmax())
                        break
                    at, ahead = min(at + ahead, end), 2 * ahead
                position[t] = at
                # An unmet document stands behind the best position; a list met to its end adds nothing.
                most += int(self.falling[max(at - 1, self.edges[t])]) if at < end else 0
            if most < least or most == 0:
                break
            depth, step = depth + step, 2 * step
        return docs, scores


def _search_group(docs: DataFrame, queries: dict, k: int) -> DataFrame:
    """item_id, doc_id and score of each task's best documents for a group of queries (id: hashes of its terms)."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([*queries.values(), np.zeros(1, np.uint64)]))
    path = scratch_path(spark, "held_terms")
    _held_terms(docs, spark.sparkContext.broadcast(vocabulary)).write.parquet(path)
    held = spark.read.parquet(path)
    n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    item_ids = list(queries)
    shared = spark.sparkContext.broadcast((weights, [np.searchsorted(vocabulary, q).tolist() for q in queries.values()]))

    def lists(batches) -> Iterator[tuple[np.ndarray, ImpactLists]]:
        weights, waiting, size = shared.value[0], [], 0

        def build():
            table = pa.Table.from_batches(waiting).combine_chunks()
            n, times = table.column("n").to_numpy(), pc.list_flatten(table.column("times")).to_numpy()
            term = pc.list_flatten(table.column("terms")).to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(n)), pc.list_value_length(table.column("terms")).to_numpy())
            length = 50 + 50 * n * n_docs // n_terms
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            return table.column("doc_id").to_numpy(), ImpactLists(doc, term, impact, len(n), len(weights))

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= _POSTINGS:
                yield build()
                waiting, size = [], 0
        if waiting:
            yield build()

    def search(batches):
        terms = shared.value[1]
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(terms)
        for doc_ids, impacts in lists(batches):
            for i, own in enumerate(terms):
                ids, scores = best[i]
                found, more = impacts.best(own, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, doc_ids[found]), np.append(scores, more)
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])),
             pa.array(np.concatenate([ids for ids, _ in best])), pa.array(np.concatenate([s for _, s in best]))], ["item", "doc_id", "score"])

    found = held.mapInArrow(search, "item long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(item_ids)), "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every item.

    Equal scores are ranked by doc_id.  Null texts have no terms; a document or
    item without an id is left out.  Items that share an id are one query with
    the terms of all; documents that share one are ranked each on its own.
    Terms are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    results = None
    for group in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        queries = defaultdict(lambda: np.zeros(0, np.uint64))
        words = term_words(pa.array([row.text for row in rows], pa.string()))
        for i, row in enumerate(rows):
            queries[row.item_id] = np.union1d(queries[row.item_id], words.hashes[words.first[i]:words.first[i + 1]])
        found = _search_group(docs, dict(queries), k)
        results = found if results is None else results.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark, data_dir: str) -> DataFrame:
    """The 50 documents that have most in common with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
