"""Token ids in compact binary files, and back.

A file holds one shard of documents in ascending id order. Each id takes just
the bits the vocabulary needs. Layout, all numbers little-endian:

    block 0, LF, block 1, LF, ..., footer, LF

    block    BLOCK_IDS ids, packed without gaps, first id in the lowest bits
             (the last block is shorter)
    footer   int64 doc_ids[n], int64 ends[n] (ids up to and with a document),
             int64 offsets[b] (where each block starts in the file),
             int64 n, b, bits, ids in all, shard number, magic

Any id lies at a known place of a known block, so a reader opens a document
anywhere in the file without touching the rest. A null doc_id is kept as the
smallest int64. Files are written by Spark's own text writer, so a lost
executor or a repeated task leaves no half-written file behind.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .encoding import encoder
from .tables import slices

BLOCK_IDS = 1 << 16
MAGIC = int.from_bytes(b"PACKEDID", "little")
NO_ID = np.iinfo(np.int64).min
TAIL = 6 * 8 + 1


def _places(bits: int) -> list[tuple[int, int, np.uint64, np.uint64]]:
    """For each of 64 ids, which fill `bits` words of 64 bits: its number, first
    word, and shifts for the part in that word and for the rest in the next."""
    return [(k, k * bits // 64, np.uint64(k * bits % 64), np.uint64(64 - k * bits % 64)) for k in range(64)]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in `bits` bits each, without gaps."""
    rows = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    rows.ravel()[:len(ids)] = ids
    words = np.zeros((len(rows), bits), dtype="<u8")
    for k, word, low, high in _places(bits):
        words[:, word] |= rows[:, k] << low
        if high < bits:
            words[:, word + 1] |= rows[:, k] >> high
    return words.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of a packed block."""
    content = np.zeros((-(-count // 64), bits), dtype="<u8")
    content.view(np.uint8).ravel()[:len(packed)] = packed
    rows = np.empty((len(content), 64), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for k, word, low, high in _places(bits):
        part = content[:, word] >> low
        if high < bits:
            part |= content[:, word + 1] << high
        rows[:, k] = part & mask
    return rows.ravel()[:count]


class TokenFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, content: bytes):
        self._bytes = np.frombuffer(content, dtype=np.uint8)
        n, blocks, self.bits, self.total, self.shard, magic = self._longs(len(content) - TAIL, 6)
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        at = len(content) - TAIL - 8 * (2 * n + blocks)
        self.doc_ids, self.ends = self._longs(at, n), self._longs(at + 8 * n, n)
        self._offsets = self._longs(at + 16 * n, blocks)
        self.starts = np.concatenate([[0], self.ends[:-1]]) if n else self.ends

    def _longs(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._bytes[at:at + 8 * count].tobytes(), dtype="<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids `start` to `end` (exclusive), reading only the blocks that hold them."""
        parts = [np.zeros(0, dtype="<u4")]
        for b in range(start // BLOCK_IDS, -(-end // BLOCK_IDS)):
            first = b * BLOCK_IDS
            count = min(BLOCK_IDS, self.total - first)
            size = -(-count * self.bits // 8)
            block = unpack(self._bytes[self._offsets[b]:self._offsets[b] + size], self.bits, count)
            parts.append(block[max(0, start - first):end - first])
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text (null: empty), append `end_id`, and write the
    ids in ascending id order, one file per shard.

    Texts are dealt out by ranges of ids before they are encoded, so they are
    encoded once and no token is shuffled. Rows that repeat an id follow each
    other. An empty table writes no file with documents.
    """

    def run(batches):
        from pyspark import TaskContext
        encode = encoder(tokenizer_path)
        bits = max(encode.vocabulary - 1, end_id).bit_length()
        doc_ids, lengths, offsets, waiting, held, place = [], [], [], [], 0, 0

        def rows(blocks):
            return pa.RecordBatch.from_arrays([pa.array(blocks, type=pa.binary())], names=["value"])

        for part in slices(batches):
            for doc_id, ids in zip(part.column(0).to_pylist(), encode.encode(part.column(1).to_pylist(), end_id)):
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(ids))
                waiting.append(ids)
                held += len(ids)
            if held >= BLOCK_IDS:
                ready = np.concatenate(waiting)
                whole = held - held % BLOCK_IDS
                blocks = [pack(ready[i:i + BLOCK_IDS], bits) for i in range(0, whole, BLOCK_IDS)]
                waiting, held = [ready[whole:]], held - whole
                for block in blocks:
                    offsets.append(place)
                    place += len(block) + 1
                yield rows(blocks)
        if not doc_ids:
            return
        last = []
        if held:
            last = [pack(np.concatenate(waiting), bits)]
            offsets.append(place)
        shard = TaskContext.get().partitionId()
        footer = np.concatenate([doc_ids, np.cumsum(lengths), offsets, [
            len(doc_ids), len(offsets), bits, sum(lengths), shard, MAGIC]]).astype("<i8").tobytes()
        yield rows([*last, footer])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # A cast from binary keeps the bytes as they are.
    (ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian 32-bit numbers)."""

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                ids = file.ids(0, file.total)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(file.starts, file.ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                     pa.array(np.full(len(sums), file.shard)), pa.array(file.starts),
                     pa.array(file.ends - file.starts), pa.array(sums, type=pa.int64())],
                    names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .filter("length > 0").select("content"))
    found = materialize(files.mapInArrow(
        run, "doc_id long, shard long, start long, n_tokens long, ids_crc32 long"))
    # One row per file: small enough to number and to send to every task.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = (found.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
              .select("shard", F.coalesce(before, F.lit(0)).alias("before")))
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
