"""Collocations against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies as st

from meteolake.llm import quotient_filter as qf
from meteolake.llm.collocations import collocations


@given(st.integers(1, 64), st.data())
def test_filters_give_back_what_they_hold(bits, data):
    numbers = st.integers(0, 2**bits - 1)
    filters = []
    for held in data.draw(st.lists(st.dictionaries(numbers, st.integers(1, 10**12), max_size=40), min_size=1, max_size=4)):
        keys = np.array(sorted(held), np.uint64)
        counts = np.array([held[int(k)] for k in keys], np.int64)
        assert (qf.restore(qf.permute(keys, bits), bits) == keys).all()
        assert (qf.permute(keys, bits) <= np.uint64(2**bits - 1)).all()
        filters.append(qf.unpack(qf.pack(keys, counts, bits)))
        assert (filters[-1][0] == keys).all() and (filters[-1][1] == counts).all()
    keys, counts, places = qf.merge(filters)
    total = Counter()
    for k, c in filters:
        total.update(dict(zip(k.tolist(), c.tolist())))
    assert dict(zip(keys.tolist(), counts.tolist())) == total and sorted(total) == keys.tolist()
    assert (keys[places] == np.concatenate([k for k, _ in filters])).all()


def plain(rows, least, top, longest=5):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in range(1, longest + 1):
                f[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 40), (12, 2000)])
def test_collocations_match_plain_counting(spark, least, top):
    draw = random.Random(5)
    words = ["the", "The", "of", "é", "É", "漢字", "a\x0bb", "x", "y", "new", "york", "city", "-", "\x1c", "'s"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" "] * 9 + ["  ", "\t", ", ", ".", "\n", "! "]) for _ in range(draw.randint(0, 60)))
        rows.append((draw.choice(["en", "en", "fr", None, "und", ""]), text + " New York City hall" * (i % 3)))
    rows += [("en", None), (None, ""), ("de", " \t\n.,"), ("one", "word"), ("en", "again and again " * 3000)] + rows[:9]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, rank long").repartition(5)
    assert sorted(map(tuple, collocations(docs, least, top=top).collect())) == plain(rows, least, top)


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
