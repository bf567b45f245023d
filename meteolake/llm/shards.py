"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits the documents at weighted medians, each time along the metadata
dimension (source, language, length) in which the part is widest, until every
leaf holds its target bytes. Medians come from distributed histograms: each pass
sums the bytes in at most ``_BINS`` slices of every open part, and the slice that
holds the median is cut again. Documents alike in a dimension are ordered by a
hash, so a source that holds most rows splits as evenly as any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from meteolake.llm.tables import stored

_BINS = 4096
_TIE_BITS = 31
_DIMENSIONS = ("by_source", "by_lang", "by_length")


@dataclass
class Part:
    """A part of the tree: the shards it will hold and, once split, where."""

    first: int
    shards: int
    dimension: str | None = None
    low: int = 0
    high: int = 0  # the median lies in [low, high]
    below: float = 0.0  # bytes under low
    children: tuple[Part, Part] | None = None


def _over(part: Part, leaf: Callable[[Part], Column]) -> Column:
    """An expression that leads each row to its part and evaluates ``leaf`` there."""
    if part.children is None:
        return leaf(part)
    left, right = part.children
    return F.when(F.col(part.dimension) < F.lit(part.high), _over(left, leaf)).otherwise(_over(right, leaf))


def _open_parts(part: Part) -> list[Part]:
    if part.children:
        return _open_parts(part.children[0]) + _open_parts(part.children[1])
    return [part] if part.shards > 1 else []


def _split_level(rows: DataFrame, root: Part, tolerance: float) -> None:
    """Split every open part into two whose bytes are as their shards."""
    spark = rows.sparkSession
    parts = {p.first: p for p in _open_parts(root)}
    located = rows.withColumn("node", _over(root, lambda p: F.lit(p.first if p.shards > 1 else None).cast("int"))).where("node is not null")
    spans = [F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d) for d in _DIMENSIONS]
    totals = {}
    for r in located.groupBy("node").agg(F.sum("size").alias("total"), *spans).collect():
        p = parts[r["node"]]
        p.dimension = max(_DIMENSIONS, key=lambda d: (r[d]["high"] >> _TIE_BITS) - (r[d]["low"] >> _TIE_BITS))
        p.low, p.high, totals[p.first] = r[p.dimension]["low"], r[p.dimension]["high"] + 1, r["total"]
    widest = F.coalesce(*[F.when(F.col("node").isin([k for k in totals if parts[k].dimension == d]), F.col(d)) for d in _DIMENSIONS])
    level = stored(located.select("node", "size", widest.alias("at")), "shard-level")
    todo = set(totals)
    while todo:
        steps = {k: -(-(parts[k].high - parts[k].low) // _BINS) for k in todo}
        ranges = spark.createDataFrame([(k, parts[k].low, parts[k].high, step) for k, step in steps.items()], "node int, low long, high long, step long")
        found = (level.join(F.broadcast(ranges), "node").where("at >= low and at < high")
                 .groupBy("node", F.expr("(at - low) div step").alias("slice")).agg(F.sum("size").alias("bytes")).collect())
        by_node: dict[int, list] = {}
        for r in found:
            by_node.setdefault(r["node"], []).append((r["slice"], r["bytes"]))
        for k, step in steps.items():
            p, goal = parts[k], totals[k] * (parts[k].shards // 2) / parts[k].shards
            for i, weight in sorted(by_node[k]):
                if p.below + weight >= goal:
                    break
                p.below += weight
            low = p.low + i * step
            high = min(low + step, p.high)
            if step == 1 or weight <= tolerance:  # cut on the nearer side of the slice
                p.high = high if p.below + weight - goal < goal - p.below else low
                todo.discard(k)
            else:
                p.low, p.high = low, high
    for p in parts.values():
        half = p.shards // 2
        p.dimension = p.dimension or _DIMENSIONS[0]  # a part without rows
        p.children = Part(p.first, half), Part(p.first + half, p.shards - half)


def shard_by_bytes(docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20, slot_rows: int = 20_000) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``docs`` needs doc_id, text, source and lang. A document's size is its text's
    UTF-8 bytes plus 16; a null text has none. Without ``shards`` there are as
    many as bring a shard near ``target_bytes``. Slots count from 0 without gaps
    in each shard; they are numbered in groups of about ``slot_rows`` rows, so no
    task sorts a whole shard. Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", "size"), 64 - _TIE_BITS)

    def coordinate(value: Column) -> Column:
        return F.shiftleft(value.cast("long"), _TIE_BITS) + tie

    def category(name: str) -> Column:  # 16 bits, about as wide as the length
        return F.crc32(F.coalesce(name, F.lit("")).cast("binary")) % 65536

    rows = stored(rows.select(
        "doc_id", "size", "text_crc32", tie.alias("tie"),
        coordinate(category("source")).alias("by_source"),
        coordinate(category("lang")).alias("by_lang"),
        coordinate(F.floor(F.log2(F.col("size").cast("double")) * F.lit(1024.0))).alias("by_length")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shards = shards or max(1, round(total / target_bytes))
    root = Part(0, shards)
    while _open_parts(root):
        _split_level(rows, root, tolerance=total / shards / 1000)

    groups = max(8, count // (shards * slot_rows))
    placed = rows.select("doc_id", "size", "text_crc32", "tie", F.pmod("tie", F.lit(groups)).cast("int").alias("group"),
                         _over(root, lambda p: F.lit(p.first)).cast("int").alias("shard"))
    counts = placed.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "group", (F.sum("n").over(Window.partitionBy("shard").orderBy("group")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("tie", "doc_id", "text_crc32", "size")) - 1
    return placed.withColumn("place", place).join(before, ["shard", "group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
