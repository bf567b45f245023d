"""Toxicity as an ordered severity, by cumulative-link regression.

Severity grades 0 < 1 < ... < K share one weight for each text feature; only the
thresholds between grades differ: P(grade >= k) = logistic(score - threshold_k).
A text's features are the words and word beginnings it contains, so inflected
and compound forms of a word count with it. The model is fitted on a bounded,
hash-ordered sample of labelled documents and applied to every whole text.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from meteolake.llm.tables import broadcast_if_small, stored
from meteolake.llm.wordhash import text_blocks

_STEM = 5  # letters of a word that count as its beginning
_LETTERS = re.compile(r"[^\W\d_]+")
_MEMO = 400_000


class WordFeatures(dict):
    """Feature ids of a white-space separated word; with ``only``, those in it alone."""

    def __init__(self, only=None):
        super().__init__()
        self.only = only

    def __missing__(self, word: str) -> frozenset[int]:
        found = set()
        for part in _LETTERS.findall(word):
            found.add(zlib.crc32(part.encode()))
            found.add(zlib.crc32(f"{part[:_STEM]}*".encode()))
        ids = frozenset(found if self.only is None else found & self.only)
        if len(self) >= _MEMO:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, set((text or "").lower().split())))


class SeverityModel(NamedTuple):
    """Feature weights shared by all grades, and the threshold below each grade from 1 on."""

    weights: dict[int, float]
    thresholds: list[float]

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of reaching grade 1, 2, ..."""
        return _logistic(scores[:, None] - np.array(self.thresholds))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _telling(texts: list[np.ndarray], toxic: np.ndarray, least_z: float) -> tuple[np.ndarray, np.ndarray]:
    """Features whose rate differs between toxic and clean texts by ``least_z`` standard errors, and their log odds."""
    none = np.array([], np.uint32)
    ids, counts = np.unique(np.concatenate([none, *texts]), return_counts=True)
    bad_ids, bad_counts = np.unique(np.concatenate([none, *(t for t, b in zip(texts, toxic) if b)]), return_counts=True)
    bad = np.zeros(len(ids))
    bad[np.searchsorted(ids, bad_ids)] = bad_counts
    bad, good = bad + 0.5, counts - bad + 0.5
    n_bad, n_good = toxic.sum() + 1, (~toxic).sum() + 1
    odds = np.log(bad / n_bad) - np.log(good / n_good)
    chosen = np.abs(odds) > least_z * np.sqrt(1 / bad + 1 / good)
    return ids[chosen], odds[chosen]


def _found(ids: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of the sorted ``ids``: the text's position, and the feature's place in ``ids``."""
    places = []
    for t in texts:
        at = np.searchsorted(ids, t)
        inside = at < len(ids)
        places.append(at[inside][ids[at[inside]] == t[inside]])
    return np.repeat(np.arange(len(texts)), list(map(len, places))), np.concatenate([np.array([], np.int64), *places])


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, least_z: float = 2.5) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean texts, 1 for the milder and 2 for the harsher half of the toxic ones.

    Harshness is the number of features in a text that toxic texts favour.
    """
    ids, odds = _telling(texts, toxic, least_z)
    harsh = np.bincount(_found(ids[odds > 0], texts)[0], minlength=len(texts))
    middle = np.median(harsh[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (harsh > middle), 0)


def fit(texts: list[np.ndarray], grades: np.ndarray, least_z: float = 2.5, steps: int = 400, penalty: float = 1e-4) -> SeverityModel:
    """Maximum-likelihood weights and thresholds for texts given as sorted arrays of distinct feature ids."""
    top = int(grades.max(initial=0))
    if top == 0:  # nothing toxic to learn from: no text reaches grade 1
        return SeverityModel({}, [30.0])
    ids, _ = _telling(texts, grades > 0, least_z)
    rows, at = _found(ids, texts)
    n = len(texts)
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    theta = np.log((1 - share) / share + 1e-9)
    x = np.concatenate((np.zeros(len(ids)), theta))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, theta = x[:len(ids)], np.sort(x[len(ids):])
        score = np.bincount(rows, w[at], n)
        edges = np.hstack((np.ones((n, 1)), _logistic(score[:, None] - theta), np.zeros((n, 1))))
        upper, lower = edges[np.arange(n), grades], edges[np.arange(n), grades + 1]
        between = np.maximum(upper - lower, 1e-9)
        slope = 1 - upper - lower  # of the log likelihood by the score
        g_theta = np.zeros(top + 2)
        np.add.at(g_theta, grades, upper * (1 - upper) / between)
        np.add.at(g_theta, grades + 1, -lower * (1 - lower) / between)
        g = np.concatenate((-np.bincount(at, slope[rows], len(ids)) / n + penalty * w, g_theta[1:-1] / n))
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = np.concatenate((w, theta)) - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return SeverityModel(dict(zip(ids.tolist(), x[:len(ids)].tolist())), np.sort(x[len(ids):]).tolist())


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> SeverityModel:
    """Fit on at most ``max_rows`` documents that ``labels`` (doc_id, toxic 0 or 1) covers, taken in hash order of doc_id."""
    chosen = stored(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "labelled")

    def run(batches):
        words = WordFeatures()
        for batch in text_blocks(batches):
            found = [np.sort(np.fromiter(words.of(t), np.uint32)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(found, pa.binary())], names=["doc_id", "toxic", "features"])

    kind = chosen.schema["toxic"].dataType.simpleString()
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(run, f"doc_id {key}, toxic {kind}, features binary").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    texts = [np.frombuffer(r["features"], np.uint32) for r in rows]
    return fit(texts, severity_grades(texts, np.array([r["toxic"] == 1 for r in rows], bool)))


def score_severity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` plus severity (expected grade), grade (most severe one more likely reached than not) and toxic.

    ``toxic``: grade 1 is reached with a probability over ``threshold``. A null or
    empty text has no features and scores as the thresholds alone say. Own
    columns named like a result are replaced.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("severity", "grade", "toxic")]

    def run(batches):
        words = WordFeatures(set(model.weights))
        for batch in text_blocks(batches):
            scores = np.array([sum(map(model.weights.get, words.of(t))) for t in batch["text"].to_pylist()], float)
            reach = model.reach(scores)
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in fields] + [pa.array(reach.sum(1)), pa.array((reach > 0.5).sum(1).astype(np.int32)), pa.array(reach[:, 0] > threshold)],
                names=[f.name for f in fields] + ["severity", "grade", "toxic"])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(run, ", ".join([*types, "severity double, grade int, toxic boolean"]))
