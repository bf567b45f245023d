"""Which tokens of two tokenizers cover the same bytes of a text, and how common each such pair is.

A is a byte-level BPE vocabulary (``tokenizers`` file), B a sentencepiece model.
Both cut the same bytes, so a running sum of token lengths gives every token's
end, and a join on the ends finds where both tokenizers cut. Between two
neighbouring ends of either side lies exactly one pair of overlapping tokens.

Tasks work on blocks of documents as Arrow tables. A block counts its own pairs;
Spark adds up these partial counts and gives each block back the totals of its
pairs, so no task ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from meteolake.llm.byte_bpe import SPLIT_PATTERN
from meteolake.llm.tables import BLOCK_ROWS, stored
from meteolake.llm.wordhash import text_blocks

_RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_level_tokens(spec: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file, by id; special tokens are left out.

    Such files write printable Latin-1 characters as themselves and number the
    other bytes from character 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(spec)
    special = {t["content"] for t in content.get("added_tokens", ())}
    ids = {i: t for t, i in content["model"]["vocab"].items() if t not in special}
    return [bytes(map(value.__getitem__, ids[i])) for i in range(len(ids))]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id: a lower one eighth block is a space, a byte piece that byte."""
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


def _lists(ids: Iterable[Sequence[int]]) -> pa.ListArray:
    """One list of ids for each text; packed one text at a time, as Python integers take several times the room."""
    packed = [array("i", x) for x in ids]
    cut = np.cumsum([0, *map(len, packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(cut), pa.array(np.frombuffer(b"".join(packed), np.int32)))


class Aligner:
    """Both tokenizers, loaded once in each worker process."""

    def __init__(self, spec_a: str, model_b: bytes):
        tokens = byte_level_tokens(spec_a)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes = [pa.array(t, pa.binary()) for t in (tokens, piece_tokens(self.b))]
        self.decimals = [pa.array(map(str, range(len(t)))) for t in self.bytes]

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """The ids of both sides for each text; none where either side's bytes are not those of a space and the text."""
        want = [f" {t}" if t else "" for t in texts]
        sides = [_lists(map(self.a.encode_ordinary, want)), _lists(self.b.encode(t, num_threads=1) if t else () for t in texts)]
        good = np.ones(len(texts), bool)
        for ids, raw in zip(sides, self.bytes):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, raw.take(pc.list_flatten(ids))), b"")
            good &= pc.equal(joined, pa.array(want, pa.string()).cast(pa.binary())).to_numpy(zero_copy_only=False)
        return sides if good.all() else [_lists(x if ok else () for x, ok in zip(ids.to_pylist(), good)) for ids in sides]

    def links(self, sides: list[pa.ListArray]) -> pa.Table:
        """Every overlapping pair in the order of the texts: doc, a, b, and where both sides end there, at_a and at_b."""
        tables = []
        for side, ids, raw in zip("ab", sides, self.bytes):
            flat = pc.list_flatten(ids)
            # All texts have the same bytes on both sides, so a place in the block tells the document and the end in it.
            end = pc.cumulative_sum(pc.binary_length(raw.take(flat)).cast(pa.int64()))
            tables.append(pa.table({"end": end, side: flat, f"at_{side}": pa.array(np.arange(len(flat), dtype=np.int64)),
                                    f"doc_{side}": pc.list_parent_indices(ids)}))
        both = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        # A token covers all places after the end before it, so a missing side is the next token of that side.
        fill = {c: pc.fill_null_backward(both[c]) for c in ("a", "b", "doc_a")}
        return pa.table({"doc": fill["doc_a"], "a": fill["a"], "b": fill["b"], "at_a": both["at_a"], "at_b": both["at_b"]})

    def digests(self, sides: list[pa.ListArray], links: pa.Table) -> tuple[np.ndarray, list[str]]:
        """Groups in each text, and the digest of all its groups written as decimal ids."""
        ends = links.filter(pc.and_(pc.is_valid(links["at_a"]), pc.is_valid(links["at_b"])))
        groups = np.bincount(ends["doc"].to_numpy(), minlength=len(sides[0]))
        written = []
        for side, ids, names in zip("ab", sides, self.decimals):
            cut = np.concatenate(([0], ends[f"at_{side}"].to_numpy() + 1)).astype(np.int32)
            written.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(cut), names.take(pc.list_flatten(ids))), ","))
        cut = np.cumsum(np.concatenate(([0], groups))).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cut), pc.binary_join_element_wise(*written, "|")), ";")
        return groups, [hashlib.sha256(x.as_buffer()).hexdigest() if n else "" for x, n in zip(lines, groups)]

    def block(self, texts: list[str]) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
        """What each text has on its own, and the distinct pairs of the block with their places in the texts."""
        sides = self.encode(texts)
        links = self.links(sides)
        n_groups, digests = self.digests(sides, links)
        pair = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
        by_text = pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        held = by_text.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        doc = links["doc"].to_numpy()
        alone = {"n_a": pc.list_value_length(sides[0]), "n_b": pc.list_value_length(sides[1]), "n_groups": pa.array(n_groups),
                 "n_links": pa.array(np.bincount(doc, minlength=len(texts))), "groups_sha256": pa.array(digests, pa.string())}
        packed = {"sizes": np.bincount(by_text["doc"].to_numpy(), minlength=len(texts)), "times": by_text["count_all"].to_numpy(),
                  "places": pc.index_in(by_text["pair"], held["pair"]).to_numpy()}
        return alone, {"pairs": held["pair"].combine_chunks(), "texts": held["count_all"].combine_chunks()} | {
            k: pa.array([v.astype(np.uint32).tobytes()], pa.binary()) for k, v in packed.items()}


@lru_cache(maxsize=1)
def _aligner(spec_a: str, model_b: bytes) -> Aligner:
    return Aligner(spec_a, model_b)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """The columns of ``docs`` but its text, plus n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A encodes a space and the text, B the text, to which it adds that space. The
    ends that both sides share cut a text into n_groups groups. Its links are all
    pairs of an A and a B token that share a byte; a pair of ids counts once for
    each text in which it is linked. count_sum adds up these counts over the
    text's links, and n_best is how many of its links are the most common one of
    their A id (ties included). groups_sha256 digests the groups, written as
    a1,a2|b1;a3|b2. A null or empty text, and one whose bytes a tokenizer changes,
    has no tokens: zeros and an empty digest. Repeated rows are texts of their own.
    Own columns named like a result are left out.

    Both files are read where this is called and travel with the tasks.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        spec_a, model_b = a.read(), b.read()
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("text", *_RESULTS)]
    alone = ["n_a", "n_b", "n_groups", "n_links"]
    results = [T.StructField(n, T.LongType()) for n in alone] + [T.StructField("groups_sha256", T.StringType())]
    block_schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(T.StructType(kept + results))),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("texts", T.ArrayType(T.LongType())),
        *[T.StructField(n, T.BinaryType()) for n in ("sizes", "times", "places")]])

    def link(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in text_blocks(batches):
            own, pairs = _aligner(spec_a, model_b).block([t or "" for t in batch["text"].to_pylist()])
            columns = [batch[f.name] for f in kept] + [own[f.name].cast(pa.string() if f.name == "groups_sha256" else pa.int64()) for f in results]
            rows = pa.StructArray.from_arrays(columns, names=[f.name for f in kept + results])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (rows, pairs["pairs"], pairs["texts"])]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, *[pairs[n] for n in ("sizes", "times", "places")]], names=block_schema.names)
            block += 1

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        sizes, times, places = (np.frombuffer(block[n][0].as_buffer(), np.uint32).astype(np.int64) for n in ("sizes", "times", "places"))
        count, best = np.zeros((2, len(block["pairs"][0])), np.int64)
        at = totals["place"].to_numpy()
        count[at], best[at] = totals["count"].to_numpy(), totals["best"].to_numpy()
        cut = np.cumsum([0, *sizes])
        sums = [np.diff(np.concatenate(([0], np.cumsum(times * x[places])))[cut]) for x in (best, count)]
        rows = block["rows"].combine_chunks().flatten()
        columns = dict(zip([f.name for f in kept + results], rows.flatten())) | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
        return pa.table([columns[n] for n in out.names], names=out.names)

    out = T.StructType(kept + [T.StructField(n, T.StringType() if n == "groups_sha256" else T.LongType()) for n in _RESULTS])
    blocks = stored(docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(link, block_schema), "linked-tokens", BLOCK_ROWS)
    partial = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "x")).select("block", "place", "x.pairs", "x.texts")
    # For one A id there are at most as many rows as B has ids.
    same_a = Window.partitionBy(F.shiftright("pairs", 32))
    totals = partial.groupBy("pairs").agg(F.sum("texts").alias("count")).withColumn("best", (F.col("count") == F.max("count").over(same_a)).cast("long"))
    answers = partial.join(totals, "pairs").select(F.col("block").alias("asked"), "place", "count", "best")
    return blocks.groupBy("block").cogroup(answers.groupBy("asked")).applyInArrow(score, out)
