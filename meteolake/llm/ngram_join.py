"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Two documents link when 100 * |A & B| >= percent * |A | B| over their sets of
distinct n-grams. The join partitions the sets vertically: the hash range of all
n-grams is cut into fragments, and each fragment is handled on its own.

1. One task per fragment counts in how many documents each n-gram occurs and
   reports those found more than once; the rest cannot be part of any overlap.
2. Counts give the global order (rare first). A linked pair must share an
   n-gram among the first |A| - ceil(percent * |A| / 100) + 1 of each set, so
   only those are joined on, and a set with too few shared n-grams drops out.
   Each set carries a sketch, one bit for each of 512 hash ranges: whether it holds
   an odd number of n-grams there. Bits that differ, and n-grams that only one of
   the two sets holds, are a lower bound of their difference, which drops most
   pairs that are merely alike before they leave the join.
3. Overlaps of a candidate pair are counted fragment by fragment and summed.

Copies collapse to one set before any join. In a large group of near copies the
pairs are not all formed: first every document is held against one pivot of
each n-gram it shares, then only pairs that those links left in different
components are tried. A pair skipped is already in one component, so the
components are those of all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from meteolake.llm.components import connected_components
from meteolake.llm.tables import stored
from meteolake.llm.wordhash import shingle_sets, text_blocks

_SEGMENTS = 4  # parts of the hash range in which overlaps are counted
_SKETCH_WORDS = 8  # 64 bits each


def _sets(batch: pa.RecordBatch, n: int) -> tuple[list[np.ndarray], list[bytes]]:
    sets = shingle_sets([(t or "").encode().lower() for t in batch["text"].to_pylist()], n)
    return sets, [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]


def shingle_keys(docs: DataFrame, n: int = 5) -> DataFrame:
    """The columns of ``docs`` but its text, plus n_shingles and set_key (equal for equal n-gram sets)."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        for batch in text_blocks(batches):
            sets, keys = _sets(batch, n)
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept] + [pa.array(list(map(len, sets)), pa.int64()), pa.array(keys, pa.binary())],
                names=[f.name for f in kept] + ["n_shingles", "set_key"])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(run, ", ".join([*types, "n_shingles long", "set_key binary"]))


def _fragment_ngrams(docs: DataFrame, n: int, fragments: int) -> DataFrame:
    """A row for each block of documents and fragment: the block's n-grams there and whose they are."""
    def run(batches):
        for batch in text_blocks(batches):
            sets, keys = _sets(batch, n)
            first = {k: i for i, k in enumerate(keys)}  # copies within the block count once
            ids = [i for i in sorted(first.values()) if len(sets[i])]
            if not ids:
                continue
            grams = np.concatenate([sets[i] for i in ids])
            owner = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(sets[i]) for i in ids])
            part = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            grams, owner = grams[order], owner[order]
            cut = np.searchsorted(part[order], np.arange(fragments + 1))
            members = b"".join(keys[i] for i in ids)
            sizes = np.array([len(sets[i]) for i in ids], np.int64).tobytes()
            block = xxhash.xxh3_128_digest(members)
            rows = [(f, block, owner[a:b].tobytes(), grams[a:b].tobytes(), sizes if f == 0 else b"", members if f == 0 else b"")
                    for f, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a or f == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                names=["fragment", "block", "owner", "grams", "sizes", "members"])

    return docs.select("text").mapInArrow(
        run, "fragment int, block binary, owner binary, grams binary, sizes binary, members binary")


def _shared_ngrams(table: pa.Table) -> pa.Table:
    """Within one fragment: each block's n-grams that more than one set holds, with their document counts."""
    owners = [np.frombuffer(x, np.uint16) for x in table["owner"].to_pylist()]
    grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
    everything = np.sort(np.concatenate(grams))
    starts = np.flatnonzero(np.concatenate(([True], everything[1:] != everything[:-1])))if len(everything) else np.array([], int)
    counts = np.diff(np.append(starts, len(everything)))
    common, counts = everything[starts][counts > 1], counts[counts > 1].astype(np.uint32)
    del everything
    out = []
    for own, gram in zip(owners, grams):
        at = np.minimum(np.searchsorted(common, gram), max(len(common) - 1, 0))
        hit = common[at] == gram if len(common) else np.zeros(len(gram), bool)
        out.append((own[hit].tobytes(), gram[hit].tobytes(), counts[at[hit]].tobytes()))
    packed = [pa.array(c, pa.binary()) for c in zip(*out)]
    return pa.table([table["block"], *packed, table["sizes"], table["members"]],
                    names=["block", "owner", "grams", "counts", "sizes", "members"])


def _candidate_sets(percent: int):
    """Within one block: the sets with enough shared n-grams, in segments, each n-gram with its place in the global order."""
    def run(table: pa.Table) -> pa.Table:
        def joined(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        sizes, members = joined("sizes", np.int64), b"".join(table["members"].to_pylist())
        owner, grams, counts = joined("owner", np.uint16), joined("grams", np.uint64), joined("counts", np.uint32)
        need = -(-sizes * percent // 100)
        shared = np.bincount(owner, minlength=len(sizes))
        keep = (shared >= need)[owner]
        owner, grams, counts = owner[keep], grams[keep], counts[keep]
        order = np.lexsort((grams, counts, owner))
        owner, grams = owner[order], grams[order]
        rows = []
        for i in np.unique(owner):
            lo, hi = np.searchsorted(owner, [i, i + 1])
            first = sizes[i] - (hi - lo)  # behind the n-grams that no other set holds
            prefix = int(sizes[i] - need[i] + 1 - first)
            part = (grams[lo:hi] >> np.uint64(62)).astype(int)
            odd = np.bincount((grams[lo:hi] % np.uint64(64 * _SKETCH_WORDS)).astype(np.int64), minlength=64 * _SKETCH_WORDS) & 1
            rows.append((members[16 * i:16 * i + 16], sizes[i], first, np.packbits(odd.astype(bool)).view(np.int64), grams[lo:lo + prefix].view(np.int64),
                         [grams[lo:hi][part == s].view(np.int64) for s in range(_SEGMENTS)]))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64()))]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["set_key", "n", "first", "sketch", "prefix", "segments"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: overlaps counted in each segment, then summed."""
    a = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("segments").alias("s_a"))
    b = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("segments").alias("s_b"))
    partial = F.zip_with("s_a", "s_b", lambda x, y: F.size(F.array_intersect(x, y)))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", F.aggregate(partial, F.lit(0), lambda x, y: x + y).alias("both"))
            .where(F.col("both") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def near_duplicate_sets(docs: DataFrame, n: int = 5, percent: int = 75, fragments: int | None = None) -> DataFrame:
    """(set_key, root) of every n-gram set linked with another one; equal root, same component.

    ``fragments`` defaults to ``spark.sql.shuffle.partitions``: size that setting
    so that one partition's share of all n-grams (8 bytes a word) fits a task.
    """
    spark = docs.sparkSession
    fragments = fragments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = _fragment_ngrams(docs, n, fragments).groupBy("fragment").applyInArrow(
        _shared_ngrams, "block binary, owner binary, grams binary, counts binary, sizes binary, members binary")
    sets = stored(shared.groupBy("block").applyInArrow(
        _candidate_sets(percent),
        "set_key binary, n long, first long, sketch array<long>, prefix array<long>, segments array<array<long>>",
    ).dropDuplicates(["set_key"]), "ngram-sets")

    posts = sets.select("set_key", "n", "first", "sketch", F.posexplode("prefix").alias("i", "gram")).select(
        "set_key", "n", "first", "sketch", "gram", (F.col("first") + F.col("i")).alias("place"))

    def reachable(x: str, y: str):
        """Whether the sets can overlap enough, by their sketches and if this n-gram is the first they share."""
        both = F.col(f"{x}.n") + F.col(f"{y}.n")
        left = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
        apart = F.col(f"{x}.first") + F.col(f"{y}.first")
        for i in range(_SKETCH_WORDS):
            apart += F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
        return (left * (100 + percent) >= percent * both) & (apart * (100 + percent) <= (100 - percent) * both)

    def ordered(x: str, y: str) -> list:
        return [F.least(f"{x}.set_key", f"{y}.set_key").alias("a"), F.greatest(f"{x}.set_key", f"{y}.set_key").alias("b")]

    # The set with the fewest n-grams of its own lies in the middle of its copies and links with most of them.
    draw = F.struct((F.col("first") / F.col("n")).alias("own"), F.xxhash64("gram", "set_key").alias("draw"), "set_key", "n", "first", "sketch", "place")
    pivots = posts.groupBy("gram").agg(F.min(draw).alias("v"), F.count(F.lit(1)).alias("sets")).where("sets > 1").select(
        "gram", "v.set_key", "v.n", "v.first", "v.sketch", "v.place")
    stars = (posts.alias("p").join(pivots.alias("v"), "gram")
             .where((F.col("p.set_key") != F.col("v.set_key")) & reachable("p", "v")).select(*ordered("p", "v")).distinct())
    links = stored(_links(stars, sets, percent), "ngram-links")
    roots = connected_components(links)

    # What is left: pairs across components. Only sets outside an n-gram's largest component look for partners.
    placed = stored(posts.join(roots.withColumnRenamed("id", "set_key"), "set_key", "left")
                    .withColumn("root", F.coalesce("root", "set_key")), "ngram-postings")
    largest = (placed.groupBy("gram", "root").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("gram").agg(F.max(F.struct("size", "root")).alias("top"), F.count(F.lit(1)).alias("roots"))
               .where("roots > 1").select("gram", F.col("top.root").alias("main")))
    several = placed.join(largest, "gram")
    x, y = several.where("root != main").alias("x"), several.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.set_key") < F.col("y.set_key"))
    rest = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.root") != F.col("y.root")) & once & reachable("x", "y"))
            .select(*ordered("x", "y")).distinct())
    more = stored(_links(rest, sets, percent), "ngram-links")
    return connected_components(links.unionByName(more)).withColumnRenamed("id", "set_key")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, fragments: int | None = None) -> DataFrame:
    """The columns of ``docs`` but its text, plus n_shingles, set_key and component_id.

    ``docs`` needs doc_id and text. component_id is the smallest doc_id that links
    reach. A text without words (or null) has no n-grams and links with nothing:
    its component is its own doc_id. Repeated rows come back as often as given;
    a null doc_id is never a component's id unless no member has another.
    """
    rows = stored(shingle_keys(docs, n), "shingle-keys")
    roots = near_duplicate_sets(docs, n, percent, fragments)
    least = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    linked = least.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    component = linked.groupBy("root").agg(F.min("least").alias("component"))
    by_set = stored(linked.join(component, "root").select("set_key", "component"), "set-components")
    return rows.join(by_set, "set_key", "left").select(
        *[c for c in docs.columns if c != "text"], "n_shingles", "set_key",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
