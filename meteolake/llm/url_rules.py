"""Allow and block rules for web addresses, found through short hashes.

A rule names a host and the start of a path. It fits that host and all its
subdomains; of several rules that fit an address the longest decides. Each
address is expanded into expressions, one for every ending of its host and start
of its path that some rule could name. Expressions meet the rules in an
equi-join on the first digits of their digests; the full digests then confirm.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from meteolake.llm.tables import BROADCAST_ROWS

_SHORT = 8  # hexadecimal digits of a digest that the join compares
_SALTS = 32  # tasks over which one expression's addresses spread where the rules are too many to broadcast
_RESULTS = ("host", "path", "rule", "verdict")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (between the first :// and the next /, ? or #, in lower case) and path (from there to ? or #).

    Both are empty for a null address and for one without ://.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("#"), path), 256)  # neither part can hold a #


def _expressions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Endings of the host with the given numbers of labels, each with starts of the path of the given lengths."""
    parts = F.split(host, r"\.", -1)
    hosts = F.transform(F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)), lambda n: F.left(path, n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("h"), p.alias("p")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The columns of ``pages``, which needs url, plus host, path, rule (host and path together) and verdict.

    ``rules`` holds host, path and verdict. The longest rule that fits decides;
    among equally long ones the longer host. A rule given twice counts once, and
    block beats other verdicts; rules with a null in any column are left out.
    Where no rule fits, rule is null and verdict is ``default``. Repeated rows come
    back as often as given. Own columns named like a result are replaced.
    """
    kept = [f"`{c}`" for c in pages.columns if c.lower() not in _RESULTS]
    host, path = url_parts(F.col("url"))
    parsed = pages.select(*kept, host.alias("host"), path.alias("path"))

    clean = (rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
             .groupBy("rule_host", "rule_path").agg(F.max_by("verdict", F.struct(F.col("verdict") == "block", "verdict")).alias("verdict"))
             .withColumn("full", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn("short", F.left("full", F.lit(_SHORT))))
    # Numbers of labels and path lengths that occur: a few small integers, however many rules there are.
    shape = clean.agg(F.collect_set(F.size(F.split("rule_host", r"\.", -1))), F.collect_set(F.length("rule_path")), F.count(F.lit(1))).first()
    labels, lengths, count = sorted(shape[0]), sorted(shape[1]), shape[2]
    if not count:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    spread = 1 if count <= broadcast_rows else _SALTS
    salted = clean.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    expanded = (parsed.select("host", "path").distinct()
                .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), labels, lengths)).alias("x"))
                .select("host", "path", _digest(F.col("x.h"), F.col("x.p")).alias("digest"), F.pmod(F.xxhash64("host", "path"), F.lit(spread)).cast("int").alias("salt"))
                .withColumn("short", F.left("digest", F.lit(_SHORT))))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"))
    best = (expanded.join(F.broadcast(salted) if spread == 1 else salted, ["short", "salt"]).where("digest = full")
            .groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")))
    return parsed.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
