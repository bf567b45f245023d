"""Byte-level BPE encoding and decoding that reproduces every merge in linear time.

A rank file lists the tokens' bytes in the order in which merges were learned.
Bytes map to the Latin-1 characters of the same numbers, so that a string
automaton over all tokens finds every token that starts at every byte. The
encoder walks a piece from the left with the longest token at each place. A
token may follow another only if merging their joined bytes would give back just
these two; that test is memoised for each pair of tokens. Where no token can
follow, the encoder steps back to a shorter one, and never tries a place twice.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meteolake.llm.wordhash import text_blocks

#: The split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO = 250_000  # entries that a worker remembers of pieces, and of pairs
_KEY = 24  # bits of a token in the key of a pair
_NONE = 1 << 60


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 bytes and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


class ByteBPE:
    """Encoder and decoder for one list of tokens in merge order."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.automaton = ahocorasick.Automaton()
        self.sizes = list(map(len, tokens))
        self.merged: dict[int, int] = {}  # token made of a pair, by the pair's key
        self.fits: dict[int, bool] = {}  # by the pair's key
        self.pieces: dict[str, tuple[tuple[int, ...], str]] = {}
        for i, t in enumerate(tokens):
            self.automaton.add_word(t.decode("latin-1"), i)
        self.automaton.make_automaton()
        # The two tokens that the last merge of each token joined; single bytes have none.
        self.parts: list[tuple[int, int] | None] = [None] * len(tokens)
        for i, t in enumerate(tokens):
            if len(t) > 1:
                self.parts[i] = next(((a, b) for k in range(1, len(t))
                                      if (a := self.rank.get(t[:k], _NONE)) < i and (b := self.rank.get(t[k:], _NONE)) < i
                                      and self._stay_apart(a, b, i)), None)
                if self.parts[i]:
                    a, b = self.parts[i]
                    self.merged[a << _KEY | b] = i

    def _stay_apart(self, left: int, right: int, before: int = _NONE) -> bool:
        """Whether the merges ranked below ``before`` leave the bytes of both tokens as just these two.

        Undoes the merges of both sides, the latest first. A merge across the
        border wins if it ranks below the merge that it would have to precede.
        """
        merged, parts = self.merged, self.parts
        limit = before
        while True:
            if merged.get(left << _KEY | right, _NONE) < limit:
                return False
            undo_left, undo_right = parts[left], parts[right]
            if undo_left is None and undo_right is None:
                return True
            # At equal ranks the left one merged first, so the right one is undone first.
            if undo_right is None or undo_left is not None and left > right:
                limit, left = left, undo_left[1]
            else:
                limit, right = right + 1, undo_right[0]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        whole = self.rank.get(raw)
        if whole is not None:
            return (whole,)
        sizes = self.sizes
        starts: list[list[int]] = [[] for _ in raw]  # tokens from each byte on, shortest first
        for end, token in self.automaton.iter(raw.decode("latin-1")):
            starts[end + 1 - sizes[token]].append(token)
        out: list[int] = []
        at, n, fits = 0, len(raw), self.fits
        while at < n:
            choices = starts[at]
            while choices:
                token = choices.pop()
                if out:
                    pair = out[-1] << _KEY | token
                    good = fits.get(pair)
                    if good is None:
                        if len(fits) >= _MEMO:
                            fits.clear()
                        good = fits[pair] = self._stay_apart(out[-1], token)
                    if not good:
                        continue
                out.append(token)
                at += sizes[token]
                break
            else:
                at -= sizes[out.pop()]
        return tuple(out)

    def encode_pieces(self, text: str) -> list[tuple[tuple[int, ...], str]]:
        """The ids of each piece of a text, also written in decimal; special tokens' strings are ordinary text."""
        out = []
        pieces = self.pieces
        for piece in self.split(text):
            found = pieces.get(piece)
            if found is None:
                ids = self._encode_piece(piece)
                found = ids, " ".join(map(str, ids))
                if len(piece) <= 40:
                    if len(pieces) >= _MEMO:
                        pieces.clear()
                    pieces[piece] = found
            out.append(found)
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [i for ids, _ in self.encode_pieces(text) for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(packed: bytes, pattern: str) -> ByteBPE:
    """One coder for each token list in a worker process."""
    return ByteBPE([base64.b64decode(t) for t in packed.split(b"\n")], pattern)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, with_ids: bool = True) -> DataFrame:
    """The columns of ``docs`` but its text, plus n_tokens, token_ids, ids_sha256, decoded_sha256.

    ``ranks_path`` is read where this is called, and the tokens travel with the
    tasks. ids_sha256 is over the decimal ids joined by one space, decoded_sha256
    over the bytes that decoding the ids gives back. A null text is empty and has
    no ids. ``with_ids=False`` leaves out token_ids. Own columns named like a
    result are left out.
    """
    packed = b"\n".join(map(base64.b64encode, read_ranks(ranks_path)))
    results = {"n_tokens": "long", **({"token_ids": "array<int>"} if with_ids else {}), "ids_sha256": "string", "decoded_sha256": "string"}
    kept = [f for f in docs.schema.fields if f.name != "text" and f.name not in results]

    kinds = {"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32()), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    def run(batches):
        coder = _coder(packed, pattern)
        for batch in text_blocks(batches):
            found = {name: [] for name in results}
            for text in batch["text"].to_pylist():
                pieces = coder.encode_pieces(text or "")
                ids = [i for x, _ in pieces for i in x]
                found["n_tokens"].append(len(ids))
                found["ids_sha256"].append(hashlib.sha256(" ".join([x for _, x in pieces]).encode()).hexdigest())
                found["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
                if with_ids:
                    found["token_ids"].append(np.array(ids, np.int32))
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + [pa.array(found[n], kinds[n]) for n in results],
                                             names=[f.name for f in kept] + list(results))

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{n} {t}" for n, t in results.items()]
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(run, ", ".join(types))
