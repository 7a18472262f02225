"""Remove passages that occur earlier in the corpus, wherever they stand.

Every document is parsed against all earlier text, in the manner of relative
Lempel-Ziv coding: greedily, as factors that are copied from an earlier place.
A factor of at least ``WINDOW`` words is a duplicate span.

The reference is indexed by phrases.  Of every ``WINDOW`` consecutive words the
phrase with the lowest hash is indexed, so equal passages choose equal phrases
wherever they stand, and one phrase in about five is enough.  Neighbouring
phrases overlap or touch; if they are found in the same earlier document at the
same distance, everything between them is equal too, and the factor goes on.
Where a factor ends, the windows across its edge may still occur at other
places.  Those windows alone are compared by hash, over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.wordhash import Words, split_words, text_slices
from dnsrare.tables import read_table

WINDOW = 20
PHRASE = 11                       # at least half a window: neighbouring phrases leave no gap
_CHOICE = WINDOW - PHRASE + 1     # phrases in a window
_NONE = np.uint64(2**64 - 1)


def index_phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word index and hash of the indexed phrases, and of all windows with the hash of their phrase."""
    at, hashes = words.windows(PHRASE)
    phrase = np.full(len(words.hashes) + WINDOW, _NONE)
    phrase[at] = hashes
    lowest, reach = phrase, 1
    while reach < _CHOICE:
        step = min(reach, _CHOICE - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    room = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.hashes))
    windows = np.flatnonzero(room >= WINDOW)
    chosen = np.full(len(words.hashes), _NONE)
    chosen[windows] = lowest[windows]
    indexed = np.zeros(len(words.hashes), bool)
    for back in range(min(_CHOICE, len(chosen))):
        indexed[back:] |= chosen[:len(chosen) - back] == phrase[back:len(words.hashes)]
    indexed &= phrase[:len(indexed)] != _NONE
    at = np.flatnonzero(indexed)
    return at, phrase[at], windows, lowest[windows]


def _phrase_rows(batches) -> Iterator[pa.RecordBatch]:
    """Every indexed phrase of a document once, with its first place."""
    for batch in batches:
        for piece in text_slices(batch):
            words = split_words(piece.column("text"))
            at, phrase, _, _ = index_phrases(words)
            text = words.text_of()[at]
            order = np.lexsort((at, phrase, text))
            text, phrase, at = text[order], phrase[order], at[order]
            first = np.ones(len(at), bool)
            first[1:] = (text[1:] != text[:-1]) | (phrase[1:] != phrase[:-1])
            text, phrase, at = text[first], phrase[first], at[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase.view(np.int64)), piece.column("doc_id").take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["phrase", "doc_id", "place"])


class _Parsed:
    """One document's windows: which repeat earlier text, and which must be compared."""

    def __init__(self, doc_id, n_words, at, phrase, windows, lowest, window_hashes, seeds):
        known, source, place = seeds
        order = np.argsort(known)
        known, source, place = known[order], source[order], place[order]
        # Where the phrase first stands in the earliest document that has it.
        where = np.minimum(np.searchsorted(known, phrase), max(len(known) - 1, 0))
        shared = known[where] == phrase if len(known) else np.zeros(len(phrase), bool)
        copied = np.zeros(n_words + 1, np.int64)
        repeated = np.zeros(len(windows), bool)
        if shared.any():
            origin = np.where(shared, source[where], doc_id)
            distance = np.where(shared, place[where] - at, 0)
            earlier = shared & ((origin < doc_id) | (distance < 0))
            goes_on = np.zeros(len(at), bool)
            goes_on[1:] = (earlier[1:] & earlier[:-1] & (origin[1:] == origin[:-1])
                           & (distance[1:] == distance[:-1]) & (np.diff(at) <= PHRASE))
            first = np.flatnonzero(earlier & ~goes_on)
            last = np.flatnonzero(earlier & ~np.append(goes_on[1:], False))
            begin, end = at[first], at[last] + PHRASE
            long = end - begin >= WINDOW
            np.add.at(copied, begin[long], 1)
            np.add.at(copied, end[long] - WINDOW + 1, -1)
            repeated = np.cumsum(copied)[windows] > 0
        # Windows outside the factors, if their phrase occurs elsewhere or again here.
        distinct, times = np.unique(phrase, return_counts=True)
        again = np.concatenate((known, distinct[times > 1]))
        open_ = np.flatnonzero(np.isin(lowest, again) & ~repeated) if len(again) else np.zeros(0, np.int64)
        hashes, begin = np.unique(window_hashes[open_], return_index=True) if len(open_) else (np.zeros(0, np.uint64), open_)
        inside = np.ones(len(open_), bool)
        inside[begin] = False
        repeated[open_[inside]] = True
        self.windows, self.repeated = windows, repeated
        self.hashes, self.starts = hashes, windows[open_[begin]]


def _parse(piece: pa.RecordBatch) -> Iterator[tuple[int, _Parsed]]:
    """The documents of a slice in which anything may repeat."""
    words = split_words(piece.column("text"))
    at, phrase, windows, lowest = index_phrases(words)
    hashes = words.windows(WINDOW)[1]
    edges = [np.searchsorted(x, words.first) for x in (at, windows)]
    seeds = piece.column("seeds")
    ends, flat = seeds.offsets.to_numpy(), seeds.values
    phrases, sources, places = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    doc_ids = piece.column("doc_id").to_pylist()
    for i, doc_id in enumerate(doc_ids):
        a, b = edges[0][i], edges[0][i + 1]
        own = phrase[a:b]
        if doc_id is None or a == b or (ends[i] == ends[i + 1] and len(np.unique(own)) == len(own)):
            continue
        begin, some = words.first[i], slice(edges[1][i], edges[1][i + 1])
        found = slice(ends[i], ends[i + 1])
        yield i, _Parsed(doc_id, words.first[i + 1] - begin, at[a:b] - begin, own, windows[some] - begin, lowest[some], hashes[some],
                         (phrases[found].view(np.uint64), sources[found], places[found]))


def _open_windows(batches) -> Iterator[pa.RecordBatch]:
    """Hash and first place of the windows that must be compared with other documents."""
    for batch in batches:
        for piece in text_slices(batch):
            doc_ids = piece.column("doc_id")
            found = [(doc_ids[i].as_py(), parsed) for i, parsed in _parse(piece) if len(parsed.hashes)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p.hashes for _, p in found]).view(np.int64)),
                     pa.array(np.repeat([doc_id for doc_id, _ in found], [len(p.hashes) for _, p in found])),
                     pa.array(np.concatenate([p.starts for _, p in found]).astype(np.int32))], ["hash", "doc_id", "start"])


def _kept_texts(batches) -> Iterator[pa.RecordBatch]:
    """Every document's words without the repeated ones, joined by one space."""
    for batch in batches:
        for piece in text_slices(batch):
            texts = [(t.as_py() or "").encode().split() for t in piece.column("text")]
            removed = [0] * len(texts)
            starts = {i: parsed.windows[parsed.repeated] for i, parsed in _parse(piece)}
            for i, words in enumerate(texts):
                more = piece.column("repeats")[i].as_py() or []
                begin = np.concatenate((starts.get(i, np.zeros(0, np.int64)), np.array(more, np.int64)))
                if len(begin):
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + WINDOW, -1)
                    kept = np.cumsum(edge)[:-1] == 0
                    removed[i] = int(len(words) - kept.sum())
                    texts[i] = [words[k] for k in np.flatnonzero(kept)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([b" ".join(t).decode() for t in texts], pa.string()),
                 pa.array([len(t) + n for t, n in zip(texts, removed)], pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, n_words and n_removed of every document.

    A word is removed if any window of 20 words around it also starts earlier:
    in a document with a smaller id, or before it in its own.  Null texts have
    no words.  Documents without an id are returned whole and are no source
    for others; texts that share an id are taken for versions of one document.
    Windows are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = docs.filter("doc_id IS NOT NULL").mapInArrow(_phrase_rows, "phrase long, doc_id long, place int")
    sources = phrases.groupBy("phrase").agg(
        F.min(F.struct("doc_id", "place")).alias("source"), F.count("*").alias("n")).filter("n > 1")
    seeds = phrases.select("phrase", "doc_id").join(sources, "phrase").groupBy("doc_id").agg(
        F.collect_list(F.struct("phrase", F.col("source.doc_id").alias("source"), "source.place")).alias("seeds"))
    none = F.array().cast("array<struct<phrase:bigint,source:bigint,place:int>>")
    seeded = docs.join(seeds, "doc_id", "left").select("doc_id", "text", F.coalesce("seeds", none).alias("seeds"))

    windows = seeded.mapInArrow(_open_windows, "hash long, doc_id long, start int")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    repeats = windows.join(earliest, "hash").filter("doc_id > earliest").groupBy("doc_id").agg(F.collect_list("start").alias("repeats"))
    return seeded.join(repeats, "doc_id", "left").select("doc_id", "text", "seeds", "repeats").mapInArrow(
        _kept_texts, "doc_id long, text string, n_words long, n_removed long")


def repeated_spans_job(spark, data_dir: str) -> DataFrame:
    """Digest of what is left of every document without passages that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
