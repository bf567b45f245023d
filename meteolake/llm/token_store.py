"""Token ids of a corpus as concatenated arrays with Elias-Fano coded document boundaries.

A written store is a Parquet table of blocks. Each block holds the ids of
consecutive documents (ascending doc_id) as one array of unsigned 32-bit
integers, and the places where its documents end. These ends are a growing
sequence, kept in Elias-Fano form: the low bits of each value are stored as they
are, the high bits as gaps in unary, about 2 + log2(mean length) bits for each
document. The k-th end is read by selecting the k-th one-bit.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from meteolake.llm.tables import BLOCK_ROWS, BROADCAST_ROWS, stored
from meteolake.llm.wordhash import text_blocks

_BLOCK_IDS = 1 << 20  # ids after which a block is closed
_MEMO = 400_000
_CHUNKS = re.compile(r"[^ \t\n\r]+").findall


class EliasFano:
    """A non-decreasing sequence of non-negative integers with random access."""

    def __init__(self, data: bytes):
        head = np.frombuffer(data[:24], np.uint64)
        self.n, self.low_bits, low_bytes = (int(x) for x in head)
        self.low = np.frombuffer(data[24:24 + low_bytes], np.uint8)
        self.high = np.frombuffer(data[24 + low_bytes:], np.uint8)
        # One-bits before each byte: select looks up the byte, then the bit in it.
        self.ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))

    @staticmethod
    def encode(values: Sequence[int] | np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        high = np.packbits(unary, bitorder="little")
        return np.array([n, low_bits, len(low)], np.uint64).tobytes() + low.tobytes() + high.tobytes()

    def __len__(self) -> int:
        return self.n

    def select(self, k: np.ndarray) -> np.ndarray:
        """The values at the given indices."""
        k = np.asarray(k, np.int64)
        byte = np.searchsorted(self.ranks, k, "right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        bit = (np.cumsum(bits, axis=1) == (k - self.ranks[byte] + 1)[:, None]).argmax(axis=1)
        out = (byte * 8 + bit - k) << self.low_bits
        for b in range(self.low_bits):
            at = k * self.low_bits + b
            out |= ((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << b
        return out


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer.from_str(spec)


class ChunkEncoder(dict):
    """Ids of white-space separated chunks, each encoded once.

    Right for tokenizers that drop white space and never join across it.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = list(map(_CHUNKS, texts))
        new = list({c for chunks in split for c in chunks if c not in self})
        if len(self) + len(new) > _MEMO:
            self.clear()
            new = list({c for chunks in split for c in chunks})
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[chunk] = np.array(found.ids, np.uint32).tobytes()
        return [b"".join(map(self.__getitem__, chunks)) for chunks in split]


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), write the store in ascending doc_id order, and return its blocks.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal doc_id follow each other in the order of their ids; a null
    doc_id comes first. Blocks: part and block number, doc_ids, ids (bytes),
    ends (Elias-Fano), n_ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    key = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], np.uint32).tobytes()

    def tokenize(batches):
        encoder = ChunkEncoder(_tokenizer(spec))
        for batch in text_blocks(batches):
            ids = [x + end for x in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, part, doc_ids, ids, size = 0, None, [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(batch.schema.field("doc_id").type)),
                 pa.array([b"".join(ids)], pa.binary()), pa.array([EliasFano.encode(ends)], pa.binary()), pa.array([int(ends[-1])], pa.int64())],
                names=["part", "block", "doc_ids", "ids", "ends", "n_ids"])

        for batch in batches:
            for p, doc_id, x in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                part = p
                doc_ids.append(doc_id)
                ids.append(x)
                size += len(x) // 4
                if size >= _BLOCK_IDS:
                    yield closed()
                    block, doc_ids, ids, size = block + 1, [], [], 0
        if ids:
            yield closed()

    coded = stored(docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {key}, ids binary"), "token-ids")
    ordered = (coded.repartitionByRange(F.col("doc_id").asc_nulls_first(), F.crc32("ids"))
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.crc32("ids"), "ids").select(F.spark_partition_id().alias("part"), "doc_id", "ids"))
    return stored(ordered.mapInArrow(pack, f"part int, block int, doc_ids array<{key}>, ids binary, ends binary, n_ids long"), "token-store", BLOCK_ROWS)


def read_tokens(store: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, token_ids, ids_crc32.

    Offsets come from the Elias-Fano ends. Block totals, one row per block, give where each block starts.
    """
    totals = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("inside")
    starts = store.select("part", "block", "n_ids").select("part", "block", inside).join(before, "part").select(
        "part", "block", (F.col("part_start") + F.col("inside")).alias("first"))
    key = store.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for row in range(len(batch)):
                first, ids = batch["first"][row].as_py(), np.frombuffer(batch["ids"][row].as_buffer(), np.uint32)
                ends = EliasFano(batch["ends"][row].as_py())
                at = np.concatenate(([0], ends.select(np.arange(len(ends)))))
                columns = [batch["doc_ids"][row].values, pa.array(first + at[:-1]), pa.array(np.diff(at))]
                columns.append(pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], pa.int64()))
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int64) for a, b in zip(at[:-1], at[1:])], pa.list_(pa.int64())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    # One row for about a million ids; broadcast while they are few, so that the ids themselves are not shuffled.
    starts = F.broadcast(starts) if store.count() <= BROADCAST_ROWS else starts
    return store.join(starts, ["part", "block"]).select("first", "doc_ids", "ids", "ends").mapInArrow(
        unpack, f"doc_id {key}, start long, n_tokens long, ids_crc32 long" + ", token_ids array<long>" * with_ids)
