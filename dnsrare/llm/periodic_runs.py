"""Find stretches of text that repeat with a period, and collapse them to one copy.

Compare a text with itself, shifted by ``lag`` words: equal words form
diagonals, and a diagonal of at least ``lag`` matches is a run with that period.
Diagonals are sparse, as they are opened only where a phrase recurs at a fitting
distance behind a different word; from there a diagonal grows word by word
until it ends, and is a run if it has become long enough.  A run of period p
repeats a phrase of p words, so phrases grow with the lag: eight words for lags
from 8 to 15, sixteen up to 31, and so on.  That keeps frequent words, and long
texts made of one phrase, from opening a diagonal for every pair of places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.wordhash import Words, mix, split_words, text_slices

LEAST_WORDS = 12
# The shortest repeat in a run: twelve words of period six match six times.
_PHRASE = LEAST_WORDS // 2
_BASE = 0xD6E8FEB86659FD93  # any odd number of 64 bits, 3 modulo 8


def _openings(words: Words, text: np.ndarray, size: int, lags: tuple[int, int], places: np.ndarray | None):
    """Where diagonals open: (earlier place, lag) of equal phrases behind different words.

    Also returns the places whose phrase recurs in their text; only these can
    begin a longer phrase that does.
    """
    at, hashes = words.windows(size)
    if places is not None:
        among = np.isin(at, places, assume_unique=True)
        at, hashes = at[among], hashes[among]
    key = hashes ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    same = key[1:] == key[:-1]
    again = np.append(same, False) | np.insert(same, 0, False) if len(at) else np.zeros(0, bool)
    key, at = key[again], at[again]
    # The word before each phrase; a text's first word has none.
    before = np.where(at == words.first[text[at]], np.uint64(0), words.hashes[at - 1])
    change = np.ones(len(at), bool)
    change[1:] = (key[1:] != key[:-1]) | (before[1:] != before[:-1])
    block = np.maximum.accumulate(np.where(change, np.arange(len(at)), 0)) if len(at) else at
    found = []
    later, earlier = np.arange(len(at)), np.arange(len(at)) - 1
    while len(later):
        # Of a row of places behind the same word, only those behind another word matter.
        equal = (earlier >= 0) & (before[earlier] == before[later]) & (key[earlier] == key[later])
        earlier = np.where(equal, block[earlier] - 1, earlier)
        near = (earlier >= 0) & (key[earlier] == key[later]) & (at[later] - at[earlier] < lags[1])
        later, earlier = later[near], earlier[near]
        lag = at[later] - at[earlier]
        opens = (lag >= lags[0]) & (before[earlier] != before[later])
        found.append(np.stack((at[earlier[opens]], lag[opens])))
        earlier = np.where(before[earlier] != before[later], earlier - 1, earlier)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64), np.sort(at)


class _Diagonals:
    """How far texts go on equal to themselves, by sums over hashes of their words."""

    def __init__(self, words: Words):
        self.powers = np.full(len(words.hashes) + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(words.hashes * self.powers[:-1], out=self.sums[1:])

    def grow(self, start: np.ndarray, lag: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of words from ``start`` that equal those ``lag`` further on, up to the text's ``end``."""
        matches, most = np.zeros(len(start), np.int64), end - start - lag
        step = 1 << int(most.max(initial=1)).bit_length()
        while step:
            to = matches + step
            fits = np.flatnonzero(to <= most)
            a, b, n = start[fits] + matches[fits], start[fits] + lag[fits] + matches[fits], step
            equal = (self.sums[a + n] - self.sums[a]) * self.powers[b - a] == self.sums[b + n] - self.sums[b]
            matches[fits[equal]] += step
            step >>= 1
        return matches


def find_runs(words: Words) -> np.ndarray:
    """Text number, start, length and period of every run, by text, start and period.

    A run has at least twelve words and two periods, cannot be extended, and is
    listed with its smallest period.
    """
    text, runs, diagonals = words.text_of(), [np.zeros((0, 4), np.int64)], None
    longest = int(words.counts().max(initial=0))
    size, lags, places = _PHRASE, (1, 8), None
    while size + lags[0] <= longest and (places is None or len(places)):
        (start, lag), places = _openings(words, text, size, lags, places)
        if len(start):
            diagonals = diagonals or _Diagonals(words)
            length = diagonals.grow(start, lag, words.first[text[start] + 1]) + lag
            long = length >= np.maximum(LEAST_WORDS, 2 * lag)
            runs.append(np.stack((text[start], start - words.first[text[start]], length, lag), axis=1)[long])
        size = lags[1]
        lags = size, 2 * size
    found = np.concatenate(runs)
    # A multiple of a run's period gives the same stretch again.
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(batches) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for piece in text_slices(batch):
            words = split_words(piece.column("text"))
            runs = find_runs(words)
            edges = np.searchsorted(runs[:, 0], np.arange(len(piece) + 1))
            # Everything in a run after its first period goes.
            change = np.zeros(len(words.hashes) + 1, np.int64)
            begin = words.first[runs[:, 0]] + runs[:, 1]
            np.add.at(change, begin + runs[:, 3], 1)
            np.add.at(change, begin + runs[:, 2], -1)
            kept = np.cumsum(change)[:-1] == 0
            texts = []
            for i, text in enumerate(piece.column("text")):
                own = (text.as_py() or "").encode().split()
                if edges[i] < edges[i + 1]:
                    own = [own[k] for k in np.flatnonzero(kept[words.first[i]:words.first[i + 1]])]
                texts.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(texts, pa.string()),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)),
                                          pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], fields=list(kind)))],
                ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text with every run cut to its first period, and the runs (start, length, period) of every document.

    Words are joined by one space.  Null and empty texts have no runs and an
    empty text.  Every row is judged on its own, so repeated or missing ids
    do no harm.  Words are compared by 64-bit hashes.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapsed, "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of the runs and of the collapsed text, by document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
