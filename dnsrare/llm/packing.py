"""Pack tokenized texts into sequences of a fixed length with little padding.

A text is cut into full sequences and a rest, and a rest of over half a
sequence at that half, as many long pieces could not be packed without gaps.  Which lengths share a sequence is a cutting-stock problem
over the histogram of lengths.  A linear program weighs patterns, that is sets
of lengths that fit a sequence; new patterns come from a knapsack that fills a
sequence with the lengths most in need.  The rounded patterns are then dealt to
the pieces by their rank among the pieces of equal length.

Only the histogram, at most one number per length, reaches the driver.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.llm.token_pieces import PieceTokenizer, spaced_pieces
from dnsrare.llm.wordhash import text_slices
from dnsrare.operators.joins import broadcast_if_small
from dnsrare.session import scratch_path
from dnsrare.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE = 1024
END_ID = 0
# The program stops when its patterns hold at most this share of padding.
_PADDING = 0.001
# ... or after this many new patterns; those found so far hold all pieces at any time.
_MOST_COLUMNS = 1000
_PIECES = "part int, doc_id long, start long, length int, nth long, doc_tokens long, ids binary"

Pattern = tuple[int, ...]   # lengths that share a sequence, longest first


def padded(filled: np.ndarray | int, size: int):
    """Length of a sequence after padding: one filled to a power of two stays as it is."""
    filled = np.asarray(filled)
    return np.where(filled & (filled - 1) == 0, filled, size)


def _best_fill(value: np.ndarray, cost: np.ndarray) -> tuple[float, list[int]]:
    """The set of lengths (repeats allowed) whose value exceeds its padded length most."""
    size = len(value) - 1
    best, last = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    best[0] = 0
    backwards = value[::-1]
    for filled in range(1, size + 1):
        options = best[:filled] + backwards[size - filled:size]
        last[filled] = at = int(options.argmax())
        best[filled] = options[at]
    gain = best - cost
    gain[0] = -np.inf
    at = filled = int(gain.argmax())
    lengths = []
    while at:
        lengths.append(at - int(last[at]))
        at = int(last[at])
    return float(gain[filled]), lengths


def _first_patterns(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """A pattern for every length, filled up with shorter ones of which enough is left, and how often each is used."""
    size, left = len(counts) - 1, counts.astype(float)
    patterns, times = [], []
    for length in np.flatnonzero(counts)[::-1].tolist():
        copies = size // length
        used, room, pattern = left[length] / copies, size % length, [length] * copies
        while used and room:
            enough = np.flatnonzero(left[1:min(room, length - 1) + 1] >= used)
            if not len(enough):
                break
            more = int(enough[-1]) + 1
            left[more] -= used
            room -= more
            pattern.append(more)
        left[length] = 0
        patterns.append(tuple(pattern))
        times.append(used)
    return patterns[::-1], np.array(times[::-1])


def _triangle_inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse of a matrix that is zero below its diagonal.

    Numpy's own inverse and large products use threads that may not survive the
    fork which starts a Spark session, and would then wait for ever.
    """
    inverse = np.zeros_like(matrix)
    for i in range(len(matrix))[::-1]:
        after = np.flatnonzero(matrix[i, i + 1:]) + i + 1
        inverse[i] = -np.einsum("j,jk->k", matrix[i, after], inverse[after])
        inverse[i, i] += 1
        inverse[i] /= matrix[i, i]
    return inverse


def _fractional(counts: np.ndarray) -> list[tuple[float, Pattern]]:
    """Patterns and how often the linear program uses each (column generation, revised simplex)."""
    size = len(counts) - 1
    cost = padded(np.arange(size + 1), size).astype(float)
    lengths = np.flatnonzero(counts)
    row = np.full(size + 1, -1)
    row[lengths] = np.arange(len(lengths))
    patterns, times = _first_patterns(counts)
    basis = np.zeros((len(lengths), len(lengths)))
    for at, pattern in enumerate(patterns):
        np.add.at(basis[:, at], row[list(pattern)], 1)
    inverse = _triangle_inverse(basis)
    price = cost[[sum(p) for p in patterns]]
    least = float((counts * np.arange(size + 1)).sum())
    for _ in range(_MOST_COLUMNS):
        if price @ times <= least * (1 + _PADDING):
            break
        value = np.full(size + 1, -np.inf)
        value[lengths] = np.einsum("i,ij->j", price, inverse)
        gain, found = _best_fill(value, cost)
        if gain <= 1e-7 * size:
            break
        column = np.zeros(len(lengths))
        np.add.at(column, row[found], 1)
        change = np.einsum("ij,j->i", inverse, column)
        falls = change > 1e-9
        ratio = np.full(len(times), np.inf)
        ratio[falls] = times[falls] / change[falls]
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        times = np.maximum(times - step * change, 0)
        times[leaves] = step
        pivot = inverse[leaves] / change[leaves]
        moved = np.flatnonzero(np.abs(change) > 1e-12)
        inverse[moved] -= np.outer(change[moved], pivot)
        inverse[leaves] = pivot
        patterns[leaves], price[leaves] = tuple(sorted(found, reverse=True)), cost[sum(found)]
    return list(zip(times.tolist(), patterns))


def _fill_rest(left: np.ndarray) -> list[Pattern]:
    """Patterns for the few pieces that rounding leaves: longest first, exact fills preferred."""
    size, patterns = len(left) - 1, []
    while left.any():
        pattern, room = [], size
        while room and left[:room + 1].any():
            there = left[:room + 1] > 0
            pair = np.flatnonzero(there[1:room] & there[room - 1:0:-1]) + 1
            pair = pair[(2 * pair != room) | (left[pair] > 1)]
            if there[room] or not pattern or not len(pair):
                taken = [int(np.flatnonzero(there)[-1])]
            else:
                taken = [int(pair[-1]), room - int(pair[-1])]
            for length in taken:
                left[length] -= 1
                room -= length
            pattern += taken
        patterns.append(tuple(sorted(pattern, reverse=True)))
    return patterns


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Pattern]]:
    """(number of sequences, lengths in each) that together hold ``counts[n]`` pieces of every length n.

    The last index of ``counts`` is the length of a full sequence.
    """
    size = len(counts) - 1
    left = np.array(counts, np.int64)
    planned: Counter[Pattern] = Counter()
    if left[size]:
        planned[size,] = int(left[size])
        left[size] = 0
    if left.any():
        for times, pattern in _fractional(left.copy()):
            # The first patterns may hold more of a length than there is, so never take more than is left.
            parts = Counter(pattern)
            whole = min(int(times + 1e-6), *(int(left[n]) // k for n, k in parts.items()))
            if whole > 0:
                planned[pattern] += whole
                for n, k in parts.items():
                    left[n] -= whole * k
        planned.update(_fill_rest(left))
    return [(times, pattern) for pattern, times in planned.items()]


def _slots(plan: list[tuple[int, Pattern]], size: int) -> list[np.ndarray]:
    """For every length: first rank, first sequence, pieces per sequence and offset, by pattern."""
    slots: list[list] = [[] for _ in range(size + 1)]
    taken, sequence = [0] * (size + 1), 0
    for times, pattern in plan:
        offset = 0
        for length, copies in sorted(Counter(pattern).items(), reverse=True):
            slots[length].append((taken[length], sequence, copies, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    return [np.array(s, np.int64).reshape(-1, 4).T for s in slots]


def _write_pieces(docs: DataFrame, path: str, tokenizer_path: str, size: int) -> None:
    """Token ids of all texts in pieces of at most ``size``, each numbered among those of its length in its part."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def cut(batches):
        kept, part = shared.value, TaskContext.get().partitionId()
        if "tokenizer" not in kept:
            kept["tokenizer"] = PieceTokenizer(kept["definition"])
        seen, half = np.zeros(size + 1, np.int64), size // 2
        for batch in batches:
            for texts in text_slices(batch):
                ids, tokens = kept["tokenizer"].texts(*spaced_pieces(texts.column("text")), END_ID)
                full, rest = tokens // size, tokens % size
                pieces = full + (rest > 0) + (rest > half)
                text = np.repeat(np.arange(len(tokens)), pieces)
                number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                beyond = number - full[text]
                start = np.where(beyond > 0, full[text] * size + half, number * size)
                length = np.where(beyond < 0, size, np.minimum(tokens[text] - start, half))
                order = np.argsort(length, kind="stable")
                of = np.bincount(length, minlength=size + 1)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(of) - of, of)
                nth += seen[length]
                seen += of
                offsets = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(text), part, np.int32)), texts.column("doc_id").take(pa.array(text)), pa.array(start),
                     pa.array(length.astype(np.int32)), pa.array(nth), pa.array(tokens[text]),
                     pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])],
                    ["part", "doc_id", "start", "length", "nth", "doc_tokens", "ids"])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES).write.parquet(path)


def pack_texts(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """Place of every piece of every text: doc_id, start, length, doc_tokens, sequence_id, offset, and its ids.

    ``ids`` are little-endian 32-bit numbers.  A null or empty text has the end
    id alone.  Rows that share a doc_id, or have none, are packed each with its
    own text.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = os.path.join(scratch_path(spark, "packing"), "pieces")
    _write_pieces(docs, path, tokenizer_path, size)
    pieces = spark.read.parquet(path)
    in_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    groups = 0
    for row in in_part.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("parts")).collect():
        counts[row.length] = row.n
        groups += row.parts
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts), size))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                n = int(length[some[0]])
                first, begin, copies, within = slots.value[n]
                at = np.searchsorted(first, rank[some], side="right") - 1
                further = rank[some] - first[at]
                sequence[some] = begin[at] + further // copies[at]
                offset[some] = within[at] + further % copies[at] * n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length", "doc_tokens")), pa.array(sequence), pa.array(offset),
                 batch.column("ids")], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    # A rank counts the pieces of equal length in earlier parts, and before it in its own.
    before = in_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    # A table this small goes to the pieces, so that their ids need no shuffle.
    ranked = pieces.join(broadcast_if_small(before, groups, 32), ["part", "length"]).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"), "ids")
    return ranked.mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents_job(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
