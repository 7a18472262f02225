"""Near-duplicate documents by MinHash signatures in a multi-index Hamming join.

A signature holds ``VALUES`` minimum hashes of a document's word shingles, cut
to 16 bits.  For documents of similarity 0.75 or more it differs in at most
``DISTANCE`` values, but for about three pairs in 100,000.  Spread over 16
chunks, so few differences leave a chunk with at most one (pigeonhole).  So
every chunk is indexed once per value that may differ, and each pair within
the distance meets under some key.  All links are confirmed on the full sets.

Equal sets are merged first.  Then every document is compared with the
earliest one it shares most keys with, which joins large groups of copies with
one comparison per document; after that only pairs from different groups are
compared, block by block where many share a key.  No pair within the distance
is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.components import connected_components
from dnsrare.llm.wordhash import Words, mix, split_words, text_slices
from dnsrare.operators.joins import broadcast_if_small
from dnsrare.session import materialize
from dnsrare.tables import read_table

SHINGLE = 5
SIMILAR_PERCENT = 75
VALUES, CHUNKS = 64, 16
DISTANCE = 30
_CHUNK = VALUES // CHUNKS
# A key's documents are compared in blocks of about this many.
BLOCK = 1000

_RNG = np.random.default_rng(8)
_FACTORS = _RNG.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _RNG.integers(1, 2**63, VALUES, dtype=np.uint64)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, end to end, and where each text's begin.

    A text of fewer words than a shingle is one shingle as a whole.
    """
    at, hashes = words.windows(SHINGLE)
    text = words.text_of()[at]
    counts = words.counts()
    for size in range(1, SHINGLE):
        if (counts == size).any():
            short = np.flatnonzero(counts == size)
            few, of = words.windows(size)
            mine = np.isin(few, words.first[short])
            text, hashes = np.append(text, short), np.append(hashes, of[mine])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signed(batches) -> Iterator[pa.RecordBatch]:
    """Size, digest and signature of every document's shingle set."""
    for batch in batches:
        for piece in text_slices(batch):
            hashes, edge = shingle_sets(split_words(piece.column("text"), lower=True))
            size = np.diff(edge)
            some = np.flatnonzero(size)
            signature = np.zeros((len(size), VALUES), np.uint16)
            digest = np.zeros((2, len(size)), np.uint64)
            if len(some):
                begin = edge[some]
                digest[0][some] = np.bitwise_xor.reduceat(mix(hashes), begin)
                digest[1][some] = np.add.reduceat(mix(hashes ^ _SALTS[0]), begin)
                for k in range(VALUES):
                    lowest = np.minimum.reduceat((hashes ^ _SALTS[k]) * _FACTORS[k], begin)
                    signature[some, k] = (mix(lowest) & np.uint64(0xFFFF)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)), pa.array([row.tobytes() for row in signature], pa.binary())],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])


def _keyed(batches) -> Iterator[pa.RecordBatch]:
    """All keys of every signature: a chunk without one of its values."""
    for batch in batches:
        n = batch.num_rows
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, CHUNKS, _CHUNK).astype(np.uint64)
        keys = np.empty((n, CHUNKS, _CHUNK), np.uint64)
        for gap in range(_CHUNK):
            packed = np.zeros((n, CHUNKS), np.uint64)
            for k in range(_CHUNK):
                if k != gap:
                    packed = (packed << np.uint64(16)) | signature[:, :, k]
            keys[:, :, gap] = packed | (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(_CHUNK) + np.uint64(gap)) << np.uint64(48)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), VALUES))], ["key", "id"])


def _links_between(key, low, high, ids, component, block, signature, texts) -> Iterator[tuple[int, np.ndarray]]:
    """Linked documents of different groups among those with one key.

    A pair is compared under the first of the keys it shares only.
    """
    slot, near_to = int(key[0]) >> 48, {}
    for i in range(len(ids) - 1):
        same = signature[i + 1:] == signature[i]
        near = (same.sum(1) >= VALUES - DISTANCE) & (component[i + 1:] != component[i])
        if low[0] != high[0]:
            near &= block[i + 1:] != block[i]
        near = np.flatnonzero(near)
        if len(near):
            chunks = same[near].reshape(-1, CHUNKS, _CHUNK)
            first = (chunks.sum(2) >= _CHUNK - 1).argmax(1)
            gap = chunks[np.arange(len(near)), first].argmin(1)
            near = near[first * _CHUNK + gap == slot]
            if len(near):
                near_to[i] = near + i + 1
    if not near_to:
        return
    wanted = np.unique(np.concatenate([np.array(list(near_to)), *near_to.values()]))
    hashes, edge = shingle_sets(split_words(pa.array(texts[wanted], pa.string()), lower=True))
    sets = dict(zip(wanted.tolist(), np.split(hashes, edge[1:-1])))
    for i, near in near_to.items():
        own, sizes = sets[i], np.array([len(sets[j]) for j in near])
        others = np.concatenate([sets[j] for j in near])
        found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
        linked = 100 * common >= SIMILAR_PERCENT * (len(own) + sizes - common)
        if linked.any():
            yield ids[i], ids[near[linked]]


def _links(batches) -> Iterator[pa.RecordBatch]:
    """Links between different groups; rows arrive sorted by key and blocks."""
    waiting = None

    def report(rows):
        found = list(_links_between(*rows))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([a for a, _ in found], [len(b) for _, b in found])),
                 pa.array(np.concatenate([b for _, b in found]))], ["a", "b"])

    for whole in batches:
        for batch in text_slices(whole):
            rows = [batch.column(c).to_numpy() for c in ("key", "low", "high", "id", "component", "block")]
            rows.append(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES))
            rows.append(batch.column("text").to_numpy(zero_copy_only=False))
            # The last key's documents may go on in the next batch.
            rows = rows if waiting is None else [np.concatenate(x) for x in zip(waiting, rows)]
            edges = [0, *(np.flatnonzero(np.diff(rows[0]) | np.diff(rows[1]) | np.diff(rows[2])) + 1).tolist()]
            for a, b in zip(edges, edges[1:]):
                yield from report([x[a:b] for x in rows])
            waiting = [x[edges[-1]:] for x in rows]
    if waiting is not None:
        yield from report(waiting)


def _confirmed(batches) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for piece in text_slices(batch, "text_a"):
            (one, edge_a), (two, edge_b) = (shingle_sets(split_words(piece.column(c), lower=True)) for c in ("text_a", "text_b"))
            similar = []
            for i in range(piece.num_rows):
                a, b = one[edge_a[i]:edge_a[i + 1]], two[edge_b[i]:edge_b[i + 1]]
                common = len(a) + len(b) - len(np.union1d(a, b))
                similar.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
            yield piece.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents in ``ids``."""
    ids = materialize(ids.distinct())
    return docs.select(F.col("doc_id").alias("id"), "text").join(broadcast_if_small(ids, ids.count(), 16), "id", "left_semi")


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of document ids that are similar on their full sets."""
    pairs = materialize(pairs)
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    one, two = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return materialize(pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable over links) of every document.

    Documents are linked if their sets of five-word shingles, in lower case,
    have a Jaccard similarity of at least 0.75.  Null and empty texts have no
    shingles and no links.  A document without an id is linked with nothing
    and has a null component_id; texts that share an id are linked.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        _signed, "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary"))
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = materialize(
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest)
        .agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature")))

    keys = classes.select("id", "signature").mapInArrow(_keyed, "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = materialize(keys.join(shared, "key"))

    best = (
        members.filter("id <> hub").groupBy("id", "hub").count()
        .groupBy("id").agg(F.max(F.struct("count", -F.col("hub"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")))
    links = confirm(best, docs)
    groups = connected_components(links)

    # What is left to compare: keys under which different groups meet.
    placed = members.select("key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    meeting = placed.groupBy("key").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("n")).filter("first <> last")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meet = materialize(placed.join(meeting.select("key", blocks.alias("blocks")), "key"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        meet.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .select("key", "id", "component", "block", other.alias("other"))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component", "block")
        .join(classes.select("id", "signature").join(_texts(docs, meet.select("id")), "id"), "id"))
    more = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").select(
        "key", "low", "high", "id", "component", "block", "signature", "text").mapInArrow(_links, "a long, b long")
    groups = connected_components(links.unionByName(more))

    named = classes.select(*digest, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *digest, F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", *digest).join(named, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group, the one with the smallest id, with its own columns.

    Of rows that share an id, the one with the first text in byte order stays,
    empty texts last; all documents without an id stay.
    """
    # A row without shingles is its own group, also where another row of its id has a text.
    ids = materialize(
        near_duplicate_groups(docs).filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("kept_id"))
        .agg(F.min("component_id").alias("component"), F.count("*").alias("n")).filter("kept_id = component").drop("component"))
    row = docs.select(F.struct("*").alias("row"))
    same_id = F.col("row.doc_id") == F.col("kept_id")
    single = row.join(ids.filter("n = 1"), same_id, "left_semi")
    order = F.struct(F.length(F.coalesce(F.btrim("row.text", F.lit(" \t\n\v\f\r")), F.lit(""))) == 0, "row.text", F.to_json("row"))
    repeated = row.join(ids.filter("n > 1"), same_id).groupBy("kept_id").agg(F.min_by("row", order).alias("row")).select("row")
    return single.unionByName(repeated).unionByName(row.filter("row.doc_id IS NULL")).select("row.*")


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
