"""Write texts as token ids in compressed blocks, and read them back.

Documents are ordered by id, tokenized, and packed into blocks of whole
documents.  A file row holds one block (see ``id_codec``) with the ids and
lengths of its documents, so every block can be read, checked and decoded on
its own by any executor.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.llm.id_codec import decode_block, encode_block
from dnsrare.llm.token_pieces import PieceTokenizer, spaced_pieces
from dnsrare.llm.wordhash import text_slices
from dnsrare.session import scratch_path
from dnsrare.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# A block is closed when it has this many ids; a longer document is one block.
BLOCK_IDS = 1 << 20
# What every special token begins with.
_SPECIAL = "<|"
_FILE_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary"


def folded_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of texts in small letters, and the number of pieces up to each text's end.

    The tokenizer folds case itself, but only after it has matched special
    tokens, so pieces that may hold one stay as they are.
    """
    pieces, ends = spaced_pieces(texts)
    small = pc.ascii_lower(pieces)
    if pc.any(pc.match_substring(texts, _SPECIAL)).as_py():
        small = pc.if_else(pc.match_substring(pieces, _SPECIAL), pieces, small)
    return small, ends


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of every document in ascending order of doc_id under ``path``.

    A null or empty text has the end id alone.  Null doc_ids come first;
    repeated ones are kept, each with its own text.  An empty table gives files
    without rows.  The tokenizer's definition is read once, by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # A Python worker keeps a broadcast value from task to task, and with it
        # the tokenizer it has built and the words that one has met.
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def packed(batches):
        part, block = TaskContext.get().partitionId(), 0
        kept = shared.value
        if "tokenizer" not in kept:
            kept["tokenizer"] = PieceTokenizer(kept["definition"])
        tokenizer = kept["tokenizer"]
        doc_ids, lengths, ids, waiting = [], [], [], 0

        def row():
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": doc_ids, "lengths": lengths,
                  "ids": encode_block(np.concatenate(ids))}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
        for batch in batches:
            for piece in text_slices(batch):
                found, sizes = tokenizer.texts(*folded_pieces(piece.column("text")), END_ID)
                doc_ids += piece.column("doc_id").to_pylist()
                lengths += sizes.tolist()
                ids.append(found)
                waiting += len(found)
                if waiting >= BLOCK_IDS:
                    yield row()
                    doc_ids, lengths, ids, waiting, block = [], [], [], 0, block + 1
        if doc_ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(packed, _FILE_SCHEMA).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files.

    A damaged block raises an error.
    """
    files = spark.read.parquet(path)
    sizes = files.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One short row per block, each of about a million ids.
    starts = sizes.withColumn("start", F.sum("n").over(Window.orderBy("part", "block")) - F.col("n")).drop("n")

    def decoded(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(starts, ["part", "block"]).select("doc_ids", "lengths", "ids", "start").mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` to new token files in the shared folder and list their documents from them."""
    spark = docs.sparkSession
    path = os.path.join(scratch_path(spark, "token_ids"), "blocks")
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(spark, path)


def token_files_job(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenized(read_table(spark, data_dir, "documents"), tokenizer_path)
