"""Surrogate keys derived from text.

The default key is the integer value of the first 15 hex digits of the MD5 of
the UTF-8 text: 60 bits, stable across runs and engines, and with a collision
chance that stays negligible for any realistic number of cities or conditions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, functions as F


def md5_key(text: Column) -> Column:
    """60-bit key from the MD5 of the text; null text gives a null key."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def text_key(text: str) -> int:
    """The key ``md5_key`` gives a text, computed locally for a handful of known values."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
