"""Phrases whose words stand together far more often than their frequencies explain.

A phrase can only be frequent if the phrases without its first and without its
last word are. So phrases are counted length by length, and a longer one is
counted only where both of those were frequent: it is then the pair of their
numbers, packed into one integer. Each block of documents counts its phrases in
a quotient filter cut into shards by the leading bits; for each shard one task
merges the sorted filters of all blocks, numbers the frequent phrases, and tells
each block the numbers of those it holds.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from meteolake.llm import quotient_filter as qf
from meteolake.llm.tables import BLOCK_ROWS, broadcast_if_small, stored
from meteolake.llm.token_store import EliasFano
from meteolake.llm.wordhash import text_blocks

_TOKENS = re.compile(rb"[.,;:!?\n\v\f\r]|[^ \t.,;:!?\n\v\f\r]+").findall
_ENDS = [b".", b",", b";", b":", b"!", b"?", b"\n", b"\v", b"\f", b"\r"]
_SHARD_WORDS = 1 << 22  # words of the corpus for each shard, at most
_BROADCAST_BYTES = 64 << 20
_UNKNOWN = "und"


def _read(batches):
    """A row for each distinct word of a block and language, and one with the block's text as places of these words.

    Flat rows keep memory small: Spark reads some thousand rows at once, whatever lists they hold.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in text_blocks(batches):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts.setdefault(_UNKNOWN if lang is None else lang, []).append((text or "").encode().lower())
        langs, words, counts, places, seen = [], [], [], [], 0
        for lang, own in texts.items():
            coded = pa.array(_TOKENS(b"\n".join(own) + b"\n"), pa.binary()).dictionary_encode()
            at, known = coded.indices.to_numpy(), coded.dictionary
            is_word = pc.invert(pc.is_in(known, pa.array(_ENDS, pa.binary()))).to_numpy(zero_copy_only=False)
            number = np.where(is_word, np.cumsum(is_word) - 1 + seen, -1)
            places.append(number[at].astype(np.int32))
            words.append(known.filter(pa.array(is_word)).cast(pa.string()))
            counts.append(np.bincount(at, minlength=len(known))[is_word])
            langs += [lang] * len(words[-1])
            seen += len(words[-1])
        columns = [pa.array(np.full(seen, block)), pa.array(np.arange(seen, dtype=np.int32)), pa.array(langs, pa.string()), pa.concat_arrays(words),
                   pa.array(np.concatenate(counts), pa.int64()), pa.nulls(seen, pa.binary())]
        text = [[block], None, None, None, None, [np.concatenate(places).tobytes()]]
        names = ["block", "place", "lang", "phrase", "f", "places"]
        yield pa.RecordBatch.from_arrays(columns, names=names)
        yield pa.RecordBatch.from_arrays([pa.array(x or [None], c.type) for x, c in zip(text, columns)], names=names)
        block += 1


def _close_gaps(ids: np.ndarray) -> bytes:
    """Numbers in their order with one -1 for each gap: only neighbours matter, and rows stay as small as what they hold."""
    return ids[(ids >= 0) | np.append(True, ids[:-1] >= 0)[:len(ids)]].tobytes()


def _name_words(batches):
    """The numbers of a block's frequent words in their order, with -1 for others and between pieces of text."""
    for batch in batches:
        for block, places, found in zip(batch["block"].to_pylist(), batch["places"], batch["found"]):
            at = np.frombuffer(places.as_buffer(), np.int32)
            numbers = np.full(max(at.max(initial=0) + 2, 1), -1, np.int32)  # the last entry serves place -1
            if found.is_valid:
                numbers[found.values.field("place").to_numpy()] = found.values.field("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_close_gaps(numbers[at])], pa.binary())], names=["block", "ids"])


def _longer(ids: bytes, bits: int) -> tuple[np.ndarray, ...]:
    """Phrases one word longer than those numbered: places, distinct permuted pairs, the pair at each place, and their counts."""
    ids = np.frombuffer(ids, np.int32).astype(np.int64)
    at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return at, *np.unique(qf.permute(ids[at] << bits | ids[at + 1], 2 * bits), return_inverse=True, return_counts=True)


def _count(bits: int, shard_bits: int):
    """Each block's filter of longer phrases, one row for each shard."""
    rest = 2 * bits - shard_bits

    def run(batches):
        for batch in batches:
            for block, ids in zip(batch["block"].to_pylist(), batch["ids"].to_pylist()):
                _, keys, _, counts = _longer(ids, bits)
                shards = keys >> np.uint64(rest) if rest < 64 else np.zeros(len(keys), np.uint64)
                cut = np.searchsorted(shards, np.arange((1 << shard_bits) + 1, dtype=np.uint64))
                rows = [(s, block, int(a), qf.pack(keys[a:b] & np.uint64((1 << rest) - 1), counts[a:b], rest)) for s, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["shard", "block", "first", "filter"])
    return run


def _merge(bits: int, shard_bits: int, least: int):
    """One shard: the frequent phrases, and for each block which of its entries are which of them.

    Both are growing sequences, as filters are sorted, and travel in Elias-Fano form: about a byte for an entry, not eight.
    """
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        filters = [qf.unpack(x) for x in table["filter"].to_pylist()]
        keys, counts, places = qf.merge(filters)
        often = counts >= least
        ranks = np.cumsum(often) - 1
        pairs = qf.restore(keys[often] | np.uint64(shard << (2 * bits - shard_bits)), 2 * bits).astype(np.int64)
        rows = [(None, shard, 0, pairs.tobytes(), ((ranks[often] << shard_bits) + shard).tobytes(), counts[often].tobytes())]
        cut = np.cumsum([0, *(len(k) for k, _ in filters)])
        for block, first, a, b in zip(table["block"].to_pylist(), table["first"].to_pylist(), cut[:-1], cut[1:]):
            hit = np.flatnonzero(often[places[a:b]])
            if len(hit):
                rows.append((block, shard, first, EliasFano.encode(hit), EliasFano.encode(ranks[places[a:b][hit]]), None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                        names=["block", "shard", "first", "at", "ids", "counts"])
    return run


def _sequence(data: bytes) -> np.ndarray:
    code = EliasFano(data)
    return code.select(np.arange(len(code)))


def _name_phrases(bits: int, shard_bits: int):
    """The numbers of a block's frequent phrases, one word longer than before, in their order."""
    def run(batches):
        for batch in batches:
            for block, ids, found in zip(batch["block"].to_pylist(), batch["ids"].to_pylist(), batch["found"].to_pylist()):
                at, keys, entry, _ = _longer(ids, bits)
                numbers = np.full(len(keys), -1, np.int32)
                for x in found:
                    numbers[_sequence(x["at"]) + x["first"]] = (_sequence(x["ids"]) << shard_bits) + x["shard"]
                out = np.full(len(ids) // 4, -1, np.int32)
                out[at] = numbers[entry]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_close_gaps(out)], pa.binary())], names=["block", "ids"])
    return run


def _pairs(bits: int):
    """The frequent phrases as rows: numbers of the phrases without the last and without the first word, own number, count."""
    def run(batches):
        for batch in batches:
            for row in zip(*[batch[c].to_pylist() for c in ("at", "ids", "counts")]):
                pair, ids, counts = (np.frombuffer(x, np.int64) for x in row)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pair >> bits, pair & (1 << bits) - 1, ids, counts)], names=["head", "tail", "id", "f"])
    return run


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words found ``min_count`` times or more in its language, and the words of each language.

    The first table has lang, phrase (words joined by a space), size (words) and
    f; the second lang and n, all word occurrences. Phrases do not reach over
    ``.,;:!?`` or a line break. A-Z count as lower case; a null lang is ``und``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(docs.select("lang", "text").mapInArrow(
        _read, "block long, place int, lang string, phrase string, f long, places binary"), "word-blocks")
    words = blocks.where("places is null").drop("places")
    totals = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "language-words")
    often = words.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
    # Numbers without gaps in any partition: the row's place in it times the partitions, plus the partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    level = stored(often.repartition(parts, "lang", "phrase").select("lang", "phrase", "f", (place * parts + F.spark_partition_id()).alias("id")), "frequent-phrases")
    found = (words.drop("f").join(broadcast_if_small(level.select("lang", "phrase", "id")), ["lang", "phrase"])
             .groupBy("block").agg(F.collect_list(F.struct("place", F.col("id").cast("int").alias("id"))).alias("found")))
    state = stored(blocks.where("places is not null").select("block", "places").join(found, "block", "left").mapInArrow(_name_words, "block long, ids binary"), "phrase-places", BLOCK_ROWS)

    size = totals.agg(F.sum("n")).first()[0] or 0
    shards = max(parts, -(-size // _SHARD_WORDS))
    levels = [level.withColumn("size", F.lit(1))]
    for words_in in range(2, max_words + 1):
        last = level.agg(F.max("id")).first()[0]
        if last is None:
            break
        bits = max(last.bit_length(), 1)
        shard_bits = min((shards - 1).bit_length(), 2 * bits)
        merged = stored(state.mapInArrow(_count(bits, shard_bits), "shard int, block long, first long, filter binary")
                        .groupBy("shard").applyInArrow(_merge(bits, shard_bits, min_count), "block long, shard int, first long, at binary, ids binary, counts binary"), "merged-phrases")
        pairs = merged.where("block is null").select("at", "ids", "counts").mapInArrow(_pairs(bits), "head long, tail long, id long, f long")
        heads = level.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"))
        tails = level.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("end"))
        level = stored(pairs.join(heads, "head").join(tails, "tail").select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "f", "id"), "frequent-phrases")
        levels.append(level.withColumn("size", F.lit(words_in)))
        if words_in < max_words:
            answers = merged.where("block is not null")
            room = answers.agg(F.sum(F.length("at") + F.length("ids"))).first()[0] or 0
            found = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "first", "at", "ids")).alias("found"))
            state = stored(state.join(F.broadcast(found) if room <= _BROADCAST_BYTES else found, "block").mapInArrow(_name_phrases(bits, shard_bits), "block long, ids binary"), "phrase-places", BLOCK_ROWS)
    out = levels[0]
    for x in levels[1:]:
        out = out.unionByName(x)
    return out.select("lang", "phrase", "size", "f"), totals


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs lang and text; a null text is empty. Phrases have 2 to
    ``max_words`` words and a >= ``min_count`` occurrences. A phrase cut in two,
    found l and r times on their own, scores floor(1000 * a * n / (l * r)) with n
    words in the language; the cut with the lowest score counts, and the first of
    equal ones. A phrase is left out if a longer one with all its words occurs as
    often. Equal scores rank by a, then by phrase in byte order. Arithmetic is
    exact in 38 digits. Tables without frequent phrases give no rows.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words)
    wide = stored(phrases, "phrases")
    candidates = wide.where("size > 1")
    # f never grows with length, so if any longer phrase occurs as often, one that is one word longer does.
    longer = candidates.where("size > 2").select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")).distinct()
    cuts = (candidates.join(longer, ["lang", "phrase", "f"], "left_anti").join(totals, "lang")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")}))
    first = wide.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = wide.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = "cast(1000 * cast(f as decimal(15)) as decimal(18)) * cast(n as decimal(19)) div (cast(l as decimal(18)) * cast(r as decimal(18)))"
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
