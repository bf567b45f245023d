"""Long byte strings that occur more than once in a corpus, removed from every document.

A byte goes if some string of ``length`` bytes that covers it also starts
elsewhere, in another document or the same one. Only strings that can be equal
are compared:

1. Every string is known by the smallest hash among its short substrings, so
   equal strings share that key. Neighbouring strings with one key form a run.
   Tasks that each own a range of keys find the runs that repeat as a whole, and
   those that share a key but differ: the borders of repeated passages.
2. Only at those borders are single strings compared, by their hashes.

Fingerprints travel packed, a block of documents at a time, and spread over all
tasks even where one passage stands in most documents. Answers come back as bits
in the order in which a block sent its fingerprints, which it can work out again.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from meteolake.llm.tables import BLOCK_ROWS, stored
from meteolake.llm.wordhash import byte_ngrams, mix, text_blocks

_SEED = 50  # bytes of the substrings that give a string its key
_PIECE = 1 << 16  # strings handled at a time in one text
_BROADCAST_BYTES = 64 << 20
_PACK = "fragment int, block long, keys binary, spans binary"


class Runs(NamedTuple):
    """Runs of neighbouring strings with one key: document, first string, end, key, hash of all their bytes."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    span: np.ndarray  # 0 where a run may hold one string twice


def find_runs(texts: list[bytes], length: int) -> Runs:
    """All runs of all texts, in order."""
    width, parts = length - _SEED + 1, []
    for doc, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _PIECE):
            raw = np.frombuffer(text[at:at + _PIECE + length - 1], np.uint8)
            seeds = byte_ngrams(raw, _SEED)
            least, size = seeds, 1
            while size * 2 <= width:
                least, size = np.minimum(least[:-size], least[size:]), size * 2
            least = np.minimum(least[:len(seeds) - width + 1], least[width - size:])
            start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            end = np.append(start[1:], len(least))
            key, whole = least[start], byte_ngrams(raw, length)
            # The key's seed stands in one place unless the run can repeat within itself.
            views = np.lib.stride_tricks.sliding_window_view(seeds, width)
            own = np.zeros(len(start), bool)
            for a in range(0, len(start), 4096):
                part = slice(a, a + 4096)
                first, last = views[start[part]] == key[part, None], views[end[part] - 1] == key[part, None]
                own[part] = (first.sum(1) > 1) | (last.sum(1) > 1) | (first.argmax(1) + start[part] != last.argmax(1) + end[part] - 1)
            span = mix(whole[start] * np.uint64(3) + mix(whole[end - 1] + (end - start).astype(np.uint64)) + key) | np.uint64(1)
            parts.append((np.full(len(start), doc), start + at, end + at, key, np.where(own, np.uint64(0), span)))
    if not parts:
        return Runs(*[np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64)])
    return Runs(*map(np.concatenate, zip(*parts)))


def _strings(texts: list[bytes], runs: Runs, chosen: np.ndarray, length: int) -> np.ndarray:
    """The hash of every string of the chosen runs, in order."""
    out = []
    for r in chosen:
        text = texts[runs.doc[r]]
        for at in range(runs.start[r], runs.end[r], _PIECE):
            end = min(at + _PIECE, runs.end[r])
            out.append(byte_ngrams(np.frombuffer(text[at:end + length - 1], np.uint8), length))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _dealt(keys: np.ndarray, fragments: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys dealt to fragments by their value: their places in the order of fragments, and where each fragment starts."""
    part = ((keys >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(fragments + 1))


def _packed(block: int, keys: np.ndarray, spans: np.ndarray, fragments: int) -> pa.RecordBatch:
    """A row for each fragment with keys of the block."""
    order, cut = _dealt(keys, fragments)
    rows = [(f, block, keys[order[a:b]].tobytes(), spans[order[a:b]].tobytes() if len(spans) else b"")
            for f, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64()] + [pa.binary()] * 2)],
                                      names=["fragment", "block", "keys", "spans"])


def _often(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = np.concatenate(([False], ranked[1:] == ranked[:-1], [False]))
    out = np.empty(len(values), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _answer(table: pa.Table, *flags: np.ndarray) -> pa.Table:
    """Send each block its entries' flags, one bit each; nothing where none is set."""
    cut = np.cumsum([0, *(len(x) // 8 for x in table["keys"].to_pylist())])
    marks = [b"".join(np.packbits(f[a:b]).tobytes() for f in flags) if any(f[a:b].any() for f in flags) else b"" for a, b in zip(cut[:-1], cut[1:])]
    return pa.table([table["block"], table["fragment"], pa.array(marks, pa.binary())], names=["block", "fragment", "marks"])


def _compare_runs(table: pa.Table) -> pa.Table:
    """Two flags for each run: it repeats as a whole, and its strings have to be compared."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    spans = np.frombuffer(b"".join(table["spans"].to_pylist()), np.uint64)
    whole = _often(spans) & (spans > 0)
    unclear = ~whole & (_often(keys) | (spans == 0))
    mixed = np.isin(keys, keys[unclear])  # some run with this key is unclear, so one copy of each other run is needed
    _, first = np.unique(spans, return_index=True)
    copy = np.zeros(len(keys), bool)
    copy[first] = True
    return _answer(table, whole, unclear | (whole & mixed & copy))


def _compare_strings(table: pa.Table) -> pa.Table:
    return _answer(table, _often(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)))


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    """One row of answers for each block; broadcast if all of them together are small."""
    out = stored(answers.where("length(marks) > 0").groupBy("block").agg(F.collect_list(F.struct("fragment", "marks")).alias(name)), name)
    size = out.select(F.explode(name).alias("x")).agg(F.sum(F.length("x.marks") + 8)).first()[0] or 0
    return F.broadcast(out) if size <= _BROADCAST_BYTES else out


def _unpack(answers: list | None, keys: np.ndarray, fragments: int, flags: int) -> np.ndarray:
    """The flags of a block's entries, one row for each flag."""
    out = np.zeros((flags, len(keys)), bool)
    if answers:
        order, cut = _dealt(keys, fragments)
        for x in answers:
            own = order[cut[x["fragment"]]:cut[x["fragment"] + 1]]
            out[:, own] = np.unpackbits(np.frombuffer(x["marks"], np.uint8).reshape(flags, -1), axis=1, count=len(own))
    return out


def remove_repeats(docs: DataFrame, length: int = 200, fragments: int | None = None, with_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, the kept bytes of every document.

    ``docs`` needs doc_id and text; texts are UTF-8 bytes and a null text is
    empty. Strings are judged on the texts as given, not on what is left, so all
    copies of a repeated passage go. Texts shorter than ``length`` stay whole.
    ``fragments`` defaults to ``spark.sql.shuffle.partitions``.
    """
    fragments = fragments or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = docs.schema["doc_id"].dataType.simpleString()

    def group(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
                 pa.array([[(t or "").encode() for t in batch["text"].to_pylist()]], pa.list_(pa.binary()))], names=["block", "doc_ids", "texts"])
            block += 1

    def pack_runs(batches):
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                runs = find_runs(texts.as_py(), length)
                yield _packed(block, runs.key, runs.span, fragments)

    def pack_strings(batches):
        for batch in batches:
            for block, texts, answers in zip(batch["block"].to_pylist(), batch["texts"], batch["runs"].to_pylist()):
                texts = texts.as_py()
                runs = find_runs(texts, length)
                chosen = np.flatnonzero(_unpack(answers, runs.key, fragments, 2)[1])
                yield _packed(block, _strings(texts, runs, chosen, length), np.zeros(0, np.uint64), fragments)

    def finish(batches):
        for batch in batches:
            for ids, texts, on_runs, on_strings in zip(batch["doc_ids"], batch["texts"], batch["runs"].to_pylist(), batch["strings"].to_pylist()):
                texts = texts.as_py()
                runs = find_runs(texts, length)
                whole, unclear = _unpack(on_runs, runs.key, fragments, 2)
                chosen = np.flatnonzero(unclear)
                sizes = runs.end[chosen] - runs.start[chosen]
                again = _unpack(on_strings, _strings(texts, runs, chosen, length), fragments, 1)[0]
                cut = np.cumsum([0, *sizes])
                edges = [np.zeros(len(t) + 1, np.int32) for t in texts]  # +1 where a repeated string starts, -1 where it ends
                for r in np.flatnonzero(whole):
                    edges[runs.doc[r]][runs.start[r]] += 1
                    edges[runs.doc[r]][runs.end[r] + length - 1] -= 1
                for r, a, b in zip(chosen, cut[:-1], cut[1:]):
                    hit = np.flatnonzero(again[a:b]) + runs.start[r]
                    edges[runs.doc[r]][hit] += 1
                    edges[runs.doc[r]][hit + length] -= 1
                found = []
                for text, edge in zip(texts, edges):
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    found.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 3 + [pa.string(), pa.binary()])]
                out = pa.RecordBatch.from_arrays([ids.values, *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
                yield out if with_text else out.select(out.schema.names[:-1])

    blocks = stored(docs.select("doc_id", "text").mapInArrow(group, f"block long, doc_ids array<{key}>, texts array<binary>"), "text-blocks", BLOCK_ROWS)
    answer = "block long, fragment int, marks binary"
    runs = _by_block(blocks.select("block", "texts").mapInArrow(pack_runs, _PACK).groupBy("fragment").applyInArrow(_compare_runs, answer), "runs")
    judged = blocks.join(runs, "block", "left")
    strings = _by_block(judged.select("block", "texts", "runs").mapInArrow(pack_strings, _PACK)
                        .groupBy("fragment").applyInArrow(_compare_strings, answer), "strings")
    return judged.join(strings, "block", "left").select("doc_ids", "texts", "runs", "strings").mapInArrow(
        finish, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
