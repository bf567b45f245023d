"""Robust scaling of a measure into [0, 1]."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from meteolake import settings as S


def unit_scaled(x: Column, lo: Column, hi: Column, min_span: float = S.MIN_SCALE_SPAN) -> Column:
    """The place of x between lo and hi, limited to [0, 1].

    0 where x or a bound is null or NaN, and where the bounds are closer than ``min_span``.
    """
    place = F.nanvl(F.try_divide(x - lo, hi - lo), F.lit(0.0))
    usable = F.abs(hi - lo) >= min_span
    return F.when(usable, F.greatest(F.least(F.coalesce(place, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))).otherwise(0.0)
