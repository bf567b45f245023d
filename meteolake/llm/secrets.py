"""Secrets in documents, found through a trigram index.

Each rule is a regular expression. The trigrams that every match must contain
are derived from it as alternatives, each a set of trigrams that all have to
occur. An inverted index lists the documents of every such trigram; joining and
counting its postings leaves the documents that can match, and only there the
expression runs. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from re import _parser as regex_tree
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from meteolake.llm.tables import broadcast_if_small, stored


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long a group of a match has to be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams that all occur in any match; empty if there is a match without any."""
    def of(parsed) -> list[tuple[set[str], str]]:
        """Alternatives so far: their trigrams and the literal text they end with."""
        found = [(set(), "")]
        for op, value in parsed:
            name = str(op)
            if name == "LITERAL" and value < 128:
                found = [(t | ({s[-2:] + chr(value).lower()} if len(s) > 1 else set()), s + chr(value).lower()) for t, s in found]
            elif name == "SUBPATTERN":
                found = joined(found, of(value[3]))
            elif name == "BRANCH":
                found = joined(found, [a for branch in value[1] for a in of(branch)])
            elif name == "MAX_REPEAT" and value[0] > 0 and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
                found = [(t, "") for t, _ in joined(found, of(list(value[2]) * min(value[0], 5)))]
            else:
                found = [(t, "") for t, _ in found]
        return found

    def joined(left, right):
        """Trigrams across the seam are left out: the query stays true, only weaker."""
        return [(a | b, t) for a, _ in left for b, t in right]

    alternatives = [sorted(t) for t, _ in of(regex_tree.parse(pattern))]
    return alternatives if all(alternatives) else []


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules with a trigram query that each document may match."""
    spark = docs.sparkSession
    wanted = [(r.kind, i, t, len(a)) for r in rules for i, a in enumerate(trigram_query(r.pattern)) for t in a]
    trigrams = F.array(*[F.lit(t) for t in sorted({w[2] for w in wanted})])
    index = docs.select("doc_id", F.lower("text").alias("text")).select(
        "doc_id", F.explode(F.filter(trigrams, lambda t: F.contains("text", t))).alias("trigram"))
    query = spark.createDataFrame(wanted, "kind string, alternative int, trigram string, n int")
    return (index.join(F.broadcast(query), "trigram").groupBy("doc_id", "kind", "alternative", "n")
            .agg(F.count_distinct("trigram").alias("hits")).where("hits = n").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: Rule, place: int) -> Column:
    """The rule's matches in ``text``, leftmost first and without overlaps, as (start, place, end) in code points."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
                         F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"))
    empty = F.array().cast("array<struct<start:int,place:int,end:int>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(F.length(m["all"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(m["part"]) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` plus spans, an array of (start, place, end).

    Starts and ends count code points, the end is exclusive, and place is the
    rule's place in ``rules``. Spans are sorted by start, then by rule; those of
    different rules may overlap. A null or empty text has none. ``docs`` needs
    doc_id and text; an own column named spans or kinds is replaced.
    """
    docs = docs.drop("spans", "kinds")
    empty = F.array().cast("array<struct<start:int,place:int,end:int>>")
    kinds = broadcast_if_small(stored(_candidates(docs, rules), "secret-candidates").withColumnRenamed("doc_id", "_id"))
    found = []
    for place, rule in enumerate(rules):
        may = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(may & F.col("text").rlike(rule.pattern), _spans(rule, place)).otherwise(empty))
    return docs.join(kinds, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        *[f"`{c}`" for c in docs.columns], F.array_sort(F.concat(*found)).alias("spans"))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans written as kind:start:end and joined by commas."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["place"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every stretch that spans cover replaced by ``mask``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return (F.when(s["end"] <= state["at"], state)
                .when((s["start"] < state["at"]) & (state["at"] > 0), F.struct(state["out"].alias("out"), s["end"].alias("at")))
                .otherwise(F.struct(F.concat(state["out"], kept, F.lit(mask)).alias("out"), s["end"].alias("at"))))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
