"""Benchmark items inside documents, found by MinHash containment.

Test items are short and documents long, so their Jaccard similarity says
little; what counts is the share of an item's n-word shingles that a document
contains. Items are partitioned by size. In each partition an item is signed by
its smallest shingle hashes, just so many that a document containing enough of
the item must hold at least one of them. Documents that hold one are candidates,
and their shingles are then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from meteolake.llm.tables import broadcast_if_small, stored


def _words(text: str) -> Column:
    """Lower-case words between ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: Column, n: int, join) -> Column:
    """``join`` of every n consecutive words; of all words where there are fewer; none without words."""
    first = F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(first, lambda i: join(*[F.get(words, i + k) for k in range(n)]))).otherwise(F.array())


def _text(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 5, percent: int = 75, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) where a document contains ``percent`` of an item's distinct shingles.

    ``docs`` needs doc_id and text, ``items`` item_id and text. ``keys`` are the
    columns of ``docs`` that name a document in the result, in place of doc_id. Null and empty
    texts match nothing. An item of fewer than n words is one shingle of all its
    words and is found wherever a document has them in a row. Rows with equal keys
    count as one if their texts do.
    """
    signed = items.select("item_id", _words("text").alias("words")).where("size(words) > 0").select(
        "item_id", F.array_distinct(_shingles(F.col("words"), n, _text)).alias("item"), F.least(F.size("words"), F.lit(n)).alias("n_words"))
    signed = stored(signed.withColumn("size_class", F.floor(F.log2(F.size("item").cast("double"))).cast("int")), "benchmark-items")
    lengths = {n, *(r.n_words for r in signed.select("n_words").distinct().collect())}  # n, and what shorter items have

    def runs_of_words(join) -> Column:
        return F.concat(*[_shingles(F.col("words"), k, join) for k in sorted(lengths)])

    # Of a class's items, the largest may miss (100 - percent) % of its shingles; one more hash cannot be missed.
    largest = F.expr("shiftleft(2, size_class) - 1")
    n_minima = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    minima = F.slice(F.array_sort(F.transform("item", lambda s: F.xxhash64(s))), F.lit(1), n_minima)
    signatures = broadcast_if_small(stored(signed.select(F.explode(minima).alias("hash")).distinct(), "benchmark-signatures"))
    owners = stored(signed.select("item_id", F.explode(minima).alias("hash")), "benchmark-owners")

    hashes = (docs.select(*keys, _words("text").alias("words"))
              .select(*keys, F.explode(runs_of_words(lambda *w: F.xxhash64(_text(*w)))).alias("hash")))
    found = hashes.join(signatures, "hash").distinct()
    pairs = stored(found.join(broadcast_if_small(owners), "hash").select(*[F.col(k).alias(f"_{k}") for k in keys], "item_id").distinct(), "benchmark-candidates")

    candidates = broadcast_if_small(stored(pairs.groupBy(*[f"_{k}" for k in keys]).agg(F.collect_set("item_id").alias("items")), "benchmark-documents"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    texts = (docs.select(*keys, "text").join(candidates, same)
             .select(*keys, "items", _words("text").alias("words"))
             .select(*keys, "items", F.array_distinct(runs_of_words(_text)).alias("shingles")))
    shared = F.size(F.array_intersect("item", "shingles"))
    return (texts.select(*keys, "shingles", F.explode("items").alias("item_id")).join(signed, "item_id")
            .select(*keys, "item_id", shared.alias("n_shared"), F.size("item").alias("n_shingles"))
            .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).distinct())
