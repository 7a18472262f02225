"""Find training documents that hold benchmark items, also edited ones.

The documents' n-grams are counted first, but only those that an item has.  In
every stretch of an item, its rarest n-grams among those that some document
holds serve as seeds: common phrases find no passages by chance, n-grams found
nowhere waste no place, and an edited copy still has a seed wherever its edits
leave some words in a row.  Where a document has a seed, the passage around it
is aligned with the item word by word (Smith-Waterman), which scores copies with
changed, added and missing words.  Most chance hits are refuted before that, as
their passages hold too few of the item's words.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.wordhash import Words, split_words, text_slices
from dnsrare.operators.joins import broadcast_if_small
from dnsrare.session import materialize
from dnsrare.tables import read_table

SEED_WORDS = 3
# Of this many n-grams in a row, the rarest is a seed ...
STRETCH = 8
# ... and so are those at most this many times as frequent.  Copies of an item raise the counts of the
# n-grams they share, so another copy with other edits must not lose its seeds to slightly rarer ones.
AS_RARE = 4
# An item is found where its aligned words, less half a word for each word
# changed, added or missing, make up this share of it.
LEAST_SHARE = 0.5
_MATCH, _CHANGE, _GAP = 1.0, -0.5, -0.5
# The benchmark is searched in blocks of about this many characters, which
# bounds what is sent to every executor.
BLOCK_CHARS = 8_000_000
# Alignments done at once: at most so many, and at most so many words side by side, which bounds memory.
_BATCH = 512
_BATCH_WORDS = 2_000_000
# An item's words are noted as bits in a row of this many bytes, a power of two.
_NOTED = 64


def _byte(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(3) & np.uint64(_NOTED - 1)).astype(np.int64)


def _bit(hashes: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (hashes & np.uint64(7)).astype(np.uint8)


@dataclass
class Items:
    """A block of benchmark items and the n-grams that may find them, sorted by hash."""

    ids: list
    words: Words
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray     # first word of the n-gram in its item
    noted: np.ndarray     # one row of bits per item, set for the hashes of its words

    @staticmethod
    def of(table: pa.Table) -> Items:
        words = split_words(table["text"].combine_chunks(), lower=True, bare=True)
        # An item shorter than an n-gram has none and can't be told from chance.
        at, grams = words.windows(SEED_WORDS)
        item = words.text_of()[at]
        order = np.argsort(grams, kind="stable")
        noted = np.zeros((len(table), _NOTED), np.uint8)
        np.bitwise_or.at(noted, (words.text_of(), _byte(words.hashes)), _bit(words.hashes))
        return Items(table["item_id"].to_pylist(), words, grams[order], item[order], (at - words.first[item])[order], noted)

    def with_rare_seeds(self, grams: np.ndarray, counts: np.ndarray) -> Items:
        """The same items with only their rare n-grams; ``grams``, in order, are those that documents hold."""
        if not len(grams):
            return replace(self, grams=self.grams[:0], item=self.item[:0], place=self.place[:0])
        at = np.minimum(np.searchsorted(grams, self.grams), len(grams) - 1)
        held = np.flatnonzero(grams[at] == self.grams)
        count, stretch = counts[at[held]], self.place[held] // STRETCH
        order = np.lexsort((stretch, self.item[held]))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.item[held][order]) != 0) | (np.diff(stretch[order]) != 0)
        least = np.minimum.reduceat(count[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        seeds = np.sort(held[order[count[order] <= AS_RARE * least]])
        return replace(self, grams=self.grams[seeds], item=self.item[seeds], place=self.place[seeds])

    def matches(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (index into ``grams``, index into the items' n-grams) with equal hashes."""
        first = np.searchsorted(self.grams, grams)
        near = np.flatnonzero(self.grams[np.minimum(first, len(self.grams) - 1)] == grams)
        first = first[near]
        count = np.searchsorted(self.grams, grams[near], side="right") - first
        shift = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(near, count), np.repeat(first, count) + shift


def most_score(passages: np.ndarray, noted: np.ndarray) -> np.ndarray:
    """A score that no alignment of a passage with its item exceeds.

    A passage word can match only if the item has it, and costs as much as a
    change otherwise; the best run of words bounds the alignment.
    """
    known = (noted[np.arange(len(passages))[:, None], _byte(passages)] & _bit(passages) != 0) & (passages != 0)
    total = np.zeros((len(passages), passages.shape[1] + 1))
    np.cumsum(np.where(known, _MATCH, max(_CHANGE, _GAP)), axis=1, out=total[:, 1:])
    return (total - np.minimum.accumulate(total, axis=1)).max(1)


def align(passages: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best local alignment score of every passage with its item.

    Both are rows of word hashes; ``lengths`` counts an item's words, and
    passages are filled up with zeros, which match nothing.
    """
    n = passages.shape[1]
    gaps = np.arange(n, dtype=np.float32) * -_GAP
    row, best = np.zeros((len(passages), n + 1), np.float32), np.zeros(len(passages), np.float32)
    for i in range(items.shape[1]):
        word = items[:, i:i + 1]
        cell = row[:, :-1] + np.where((passages == word) & (word != 0), np.float32(_MATCH), np.float32(_CHANGE))
        np.maximum(cell, row[:, 1:] + np.float32(_GAP), out=cell)
        np.maximum(cell, 0, out=cell)
        # A run of passage words without a counterpart: the best start less its length.
        row[:, 1:] = np.maximum.accumulate(cell + gaps, axis=1) - gaps
        best = np.where(i < lengths, np.maximum(best, row.max(1)), best)
    return best


def find_passages(words: Words, items: Items) -> dict[str, np.ndarray]:
    """Best alignment of every text with every item it shares a seed with, if it is good enough."""
    at, grams = words.windows(SEED_WORDS)
    hit, seed = items.matches(grams)
    if not len(hit):
        return {name: np.zeros(0, np.int64) for name in ("text", "item", "share", "first_word", "n_words")}
    text, item = words.text_of()[at[hit]], items.item[seed]
    length = items.words.counts()[item]
    begins = at[hit] - items.place[seed]       # where the whole item would begin
    order = np.lexsort((begins, item, text))
    text, item, length, begins = text[order], item[order], length[order], begins[order]
    # Seeds that put the item in about the same place belong to one passage.
    slack = length // 4 + 2
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(begins) > slack[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1
    text, item, length, slack = text[first], item[first], length[first], slack[first]
    start = np.maximum(begins[first] - slack, words.first[text])
    end = np.minimum(begins[last] + length + slack, words.first[text + 1])
    score = np.zeros(len(text))
    by_size = np.argsort(end - start, kind="stable")

    def rows(hashes, begin, size):
        wide = np.arange(size.max())
        return np.where(wide < size[:, None], hashes[np.minimum(begin[:, None] + wide, len(hashes) - 1)], np.uint64(0))

    widest = np.maximum(end - start, length)

    def batches(chosen):
        at = 0
        while at < len(chosen):
            size = _BATCH
            while size > 1 and size * widest[chosen[at:at + size]].max() > _BATCH_WORDS:
                size //= 2
            yield chosen[at:at + size]
            at += size

    for some in batches(by_size):
        score[some] = most_score(rows(words.hashes, start[some], end[some] - start[some]), items.noted[item[some]])
    able = score >= LEAST_SHARE * length
    score[~able] = 0
    for some in batches(by_size[able[by_size]]):
        score[some] = align(rows(words.hashes, start[some], end[some] - start[some]),
                            rows(items.words.hashes, items.words.first[item[some]], length[some]), length[some])
    share = score / np.maximum(length, 1)
    order = np.lexsort((start, -share, item, text))
    order = order[share[order] >= LEAST_SHARE]
    best = np.ones(len(order), bool)
    best[1:] = (text[order][1:] != text[order][:-1]) | (item[order][1:] != item[order][:-1])
    order = order[best]
    return {"text": text[order], "item": item[order], "share": share[order],
            "first_word": (start - words.first[text])[order], "n_words": (end - start)[order]}


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every document and benchmark item found in it.

    Returns doc_id, item_id, share (of the item that is aligned), and the
    passage: first_word and n_words.  Null and empty texts hold nothing, nor
    are items of fewer than three words found; repeated documents are reported
    alike, and so are repeated items.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n
    blocks = chars // BLOCK_CHARS + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, share double, first_word long, n_words long"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        chosen = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = Items.of(chosen.select(F.col("item_id").cast("long").alias("item_id"), "text").toArrow())
        if len(items.grams):
            items = items.with_rare_seeds(*count_grams(docs, np.unique(items.grams)))
        if len(items.grams):
            result = result.unionByName(_search(docs, items, schema))
    return result


def count_grams(docs: DataFrame, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``grams`` that any document holds, in order, and how often all documents hold each.

    ``grams`` are distinct and in order.  Each task counts by itself, so at most one
    row for each of them leaves a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grams)

    def counted(batches):
        wanted = shared.value
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for piece in text_slices(batch):
                _, found = split_words(piece.column("text"), lower=True, bare=True).windows(SEED_WORDS)
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                at, n = np.unique(at[wanted[at] == found], return_counts=True)
                counts[at] += n
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["at", "n"])

    total = docs.mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow().sort_by("at")
    return grams[total["at"].to_numpy()], total["n"].to_numpy()


def _search(docs: DataFrame, items: Items, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def searched(batches):
        for batch in batches:
            for piece in text_slices(batch):
                found = find_passages(split_words(piece.column("text"), lower=True, bare=True), shared.value)
                if len(found["text"]):
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("doc_id").take(pa.array(found["text"])),
                         pa.array([shared.value.ids[i] for i in found["item"]], pa.int64()), pa.array(found["share"]),
                         pa.array(found["first_word"]), pa.array(found["n_words"])],
                        ["doc_id", "item_id", "share", "first_word", "n_words"])

    return docs.mapInArrow(searched, schema)


def contamination_job(spark, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and passages."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id can't be told apart and stay."""
    found = materialize(find_contaminated(docs, benchmark).select("doc_id").filter("doc_id IS NOT NULL").distinct())
    return docs.join(broadcast_if_small(found, found.count(), 16), "doc_id", "left_anti").select(*docs.columns)
