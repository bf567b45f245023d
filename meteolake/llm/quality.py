"""Text quality rules as a short-circuit cascade.

Base statistics are taken of every text. Texts that pass the base check go
through further rules, each a yes-or-no test on the text, until one rejects
them. The rules' order is measured, not fixed: a sample gives each rule's cost
and rejection rate, and the rules with the most rejections per second go first.
The order changes only the time taken and which failing rule is named.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from meteolake.llm.wordhash import ngrams, text_blocks, word_hashes

_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


class Stats(NamedTuple):
    """Base statistics of one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        """Too short, or more than half of its words repeat."""
        return self.n_words < 50 or self.n_repeat_words * 100 > self.n_words * 50


_WORD_WITH_LETTER = re.compile(r"\S*[^\W\d_]\S*")


def _many_capitals(text: str, s: Stats) -> bool:
    upper = len(re.findall(r"[A-Z]", text))
    return upper > len(re.findall(r"[a-z]", text))


#: Each rule says whether it rejects a text that passed the base check.
RULES: dict[str, Callable[[str, Stats], bool]] = {
    "symbols": lambda text, s: s.n_symbols * 10 > s.n_words,
    "repeated_lines": lambda text, s: s.n_dup_lines * 2 > text.count("\n") + 1,
    "word_length": lambda text, s: not 2 * s.n_words <= s.word_chars <= 12 * s.n_words,
    "capitals": _many_capitals,
    "few_letters": lambda text, s: len(_WORD_WITH_LETTER.findall(text)) * 10 < 7 * s.n_words,
    "bullets": lambda text, s: len(re.findall(r"(?m)^\s*[-*•]", text)) * 10 > 9 * (text.count("\n") + 1),
    "ellipses": lambda text, s: len(re.findall(r"(?m)(?:\.\.\.|…)\s*$", text)) * 10 > 3 * (text.count("\n") + 1),
}


def text_stats(texts: list[str]) -> Iterator[Stats]:
    """The base statistics of each text."""
    raws = [t.encode() for t in texts]
    words, at = word_hashes(raws)
    triples = ngrams(words, 3)
    for text, raw, lo, hi in zip(texts, raws, at[:-1], at[1:]):
        repeats = 0
        if hi - lo > 3:
            _, inverse, counts = np.unique(triples[lo:hi - 2], return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[inverse] > 1)
            if len(again):
                repeats = len(np.unique(again[:, None] + np.arange(3)))
        lines = [x for x in raw.split(b"\n") if x.strip()]
        yield Stats(int(hi - lo), len(text) - len(raw) + len(raw.translate(None, _SPACE)),
                    len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeats)


def cascade_order(docs: DataFrame, sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second of work, the most first, measured on ``sample_rows`` texts."""
    def measure(batches):
        cost, rejected = dict.fromkeys(RULES, 1e-9), dict.fromkeys(RULES, 0)
        for batch in text_blocks(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            for text, stats in zip(texts, text_stats(texts)):
                if not stats.failed:
                    for name, rule in RULES.items():
                        began = time.perf_counter()
                        rejected[name] += rule(text, stats)
                        cost[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(RULES), "cost": list(cost.values()), "rejected": list(rejected.values())})

    seen = (docs.select("text").limit(sample_rows).mapInArrow(measure, "rule string, cost double, rejected long")
            .groupBy("rule").agg((F.sum("rejected") / F.sum("cost")).alias("gain")).collect())
    gain = {r["rule"]: r["gain"] for r in seen}
    return sorted(RULES, key=lambda name: -gain.get(name, 0))


def quality_rules(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """The columns of ``docs`` but its text, plus the base statistics, base_failed, kept and rejected_by.

    A null text counts as empty, has no words and fails the base check.
    ``rejected_by`` is ``base``, the first rule of the cascade that rejected the
    text, or null for a text that is kept. Own columns named like one of the
    results are left out.
    """
    order = cascade_order(docs, sample_rows)
    results = [*Stats._fields, "base_failed", "kept", "rejected_by"]
    kept = [f for f in docs.schema.fields if f.name not in ("text", *results)]

    def run(batches):
        for batch in text_blocks(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            stats = list(text_stats(texts))
            why = ["base" if s.failed else next((r for r in order if RULES[r](t, s)), None) for t, s in zip(texts, stats)]
            columns = [pa.array(c, pa.int64()) for c in zip(*stats)]
            columns += [pa.array([s.failed for s in stats]), pa.array([w is None for w in why]), pa.array(why, pa.string())]
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + columns, names=[f.name for f in kept] + results)

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{n} long" for n in Stats._fields]
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(
        run, ", ".join([*types, "base_failed boolean, kept boolean, rejected_by string"]))
