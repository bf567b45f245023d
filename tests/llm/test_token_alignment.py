"""Token alignment against the tokenizer libraries and a plain walk over all pairs of tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from meteolake.llm.token_alignment import align_tokens, piece_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [  # made up for the test, with white space and characters that tokenizers treat in their own ways
    "One plain sentence, with a comma.", "One plain sentence, with a comma.", "", None, " ", "  two  spaces \n and\t tabs \r\n", "a\n b\n\n  c ", "trailing ",
    "It's 1234567 naïve façades – 漢字かな 🙂🙂‍!", "<s> </s> <|endoftext|> <0x41> <unk>", "▁low ▁ block", "\x1c!\x1c a\x85 b\xa0 c", "﻿mark é ﬁ",
    "x" * 3000, "word " * 4000, "\x00 null", "!!!\x1c \x1d ??",
]


def expected(texts):
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    raw_b = piece_tokens(b)
    rows, count = [], Counter()
    for text in texts:
        want = b"" if not text else f" {text}".encode()
        found = a.encode(f" {text}", add_special_tokens=False) if text else None
        ids = [found.ids, b.encode(text)] if text else [[], []]
        lengths = [[], [len(raw_b[i]) for i in ids[1]]]
        if text:  # the byte-level side writes one character for each byte
            lengths[0] = [len(t) for t in found.tokens]
        if sum(lengths[0]) != len(want) or b"".join(raw_b[i] for i in ids[1]) != want:
            ids, lengths = [[], []], [[], []]
        spans = []
        for side in (0, 1):
            at, own = 0, []
            for i, n in zip(ids[side], lengths[side]):
                own.append((i, at, at + n))
                at += n
            spans.append(own)
        links, first = [], 0
        for i, lo, hi in spans[0]:
            while first < len(spans[1]) and spans[1][first][2] <= lo:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < hi:
                links.append((i, spans[1][k][0]))
                k += 1
        cuts = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups, lo = [], 0
        for hi in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in own if lo <= s and e <= hi) for own in spans) if len(cuts) < 3000 else "")
            lo = hi
        rows.append([len(ids[0]), len(ids[1]), len(cuts), links, ";".join(groups)])
        count.update(set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if links else "") for n_a, n_b, n_groups, links, groups in rows]


def test_alignment_matches_the_tokenizer_libraries(spark):
    rows = [(i, t, "own", 5) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, N_a long").repartition(3)
    out = align_tokens(docs, *PATHS)
    assert out.columns == ["doc_id", "source", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r[0]: tuple(r[2:]) for r in out.collect()}
    want = expected([r[1] for r in rows])
    assert len(got) == len(rows)
    for row, values in zip(rows, want):
        skip = 1 if values[2] >= 3000 else 0  # the plain walk is too slow to write these groups out
        assert got[row[0]][:7 - skip] == values[:7 - skip], row[:1]
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
