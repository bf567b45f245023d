"""Per-group percentiles of several measures.

``exact_group_percentiles`` returns, for each group and measure, the value v_k
of rank k = ceil(n * percent / 100) among the group's n non-null, non-NaN values
(the discrete percentile). It never gathers a whole group in one task, so a
station that holds a large share of all rows does not become one huge task:

1. One mergeable aggregate per (group, measure) yields the count n and
   approximate quantiles just below and just above each target rank
   (``percentile_approx`` has a documented relative rank error of 1/accuracy,
   and the bracket is several times that wide).
2. One partial aggregate over the values counts, per group, how many values
   fall below each bracket, and how often each distinct value inside a
   bracket occurs. Equal values collapse map-side, so ties are cheap.
3. A running sum over the small candidate table, ordered by value, finds the
   first value whose cumulative count reaches k.

The brackets are written to the shared work folder and read back, so Spark knows
their size when it joins them to the values: a small table is broadcast before
any value is shuffled. A larger one is joined on a salted key, which spreads the
values of a hot group over ``SALTS`` tasks until they are counted.

``approx_group_percentiles`` is the one-pass sketch alone, for callers who can
accept a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from meteolake import settings as S
from meteolake.sources.scratch import written

#: Tasks over which the values of one group are spread while they are counted.
SALTS = 16


def _clean(c: Column) -> Column:
    c = c.cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _long_values(df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """(group..., measure, v): one row per input row and measure; NaN becomes null."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("measure"), _clean(F.col(col)).alias("v"))
        for name, col in measures.items()
    ])
    return (df.select(*group_cols, F.explode(pairs).alias("_m"))
              .select(*group_cols, "_m.measure", "_m.v"))


def _out_name(measure: str, percent: int) -> str:
    return f"{measure}_p{percent}"


def exact_group_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    percents: Sequence[int] = (S.LOWER_PERCENT, S.UPPER_PERCENT),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact discrete percentiles per group: one row per group present in ``df``.

    ``measures`` maps an output prefix to a column; output columns are
    ``<prefix>_p<percent>``, null when the measure has no value in the group.
    ``accuracy`` only sets the width of the candidate bracket, never the result.
    """
    g = list(group_cols)
    n_pct = len(percents)
    long = _long_values(df, g, measures)
    margin = 4.0 / accuracy

    probs: list[float] = []
    for pct in percents:
        p = pct / 100.0
        probs += [max(p - margin, 0.0), min(p + margin, 1.0)]
    stats = long.groupBy(*g, "measure").agg(
        F.count("v").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", probs, accuracy).alias("q"),
    )
    # Per percent i: target rank k_i = ceil(n * pct / 100) in exact integer
    # arithmetic and the bracket [lo_i, hi_i] around it (the group's extremes
    # where the bracket reaches past either end).
    bracket = []
    for i, pct in enumerate(percents):
        p = pct / 100.0
        lo = F.col("q")[2 * i] if p - margin > 0 else F.col("vmin")
        hi = F.col("q")[2 * i + 1] if p + margin < 1 else F.col("vmax")
        bracket += [F.expr(f"(n * {pct} + 99) div 100").alias(f"k{i}"), lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    brackets = written(stats.select(*g, "measure", *bracket), "percentile-brackets")
    bracket_cols = [c for i in range(n_pct) for c in (f"k{i}", f"lo{i}", f"hi{i}")]
    v = F.col("v")

    def inside(value: Column, i: int) -> Column:
        return value.isNotNull() & (value >= F.col(f"lo{i}")) & (value <= F.col(f"hi{i}"))

    in_any = F.lit(False)
    for i in range(n_pct):
        in_any = in_any | inside(v, i)

    # Pass over the values: those inside a bracket stay as candidates. The others
    # collapse into one marker row per group, which also keeps groups without values.
    salted = brackets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    tagged = long.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS))).join(salted, [*g, "measure", "salt"]).select(
        *g, "measure", *bracket_cols, F.when(in_any, v).alias("cand"),
        *[(v.isNotNull() & (v < F.col(f"lo{i}"))).cast("int").alias(f"below{i}") for i in range(n_pct)])
    counted = tagged.groupBy(*g, "measure", *bracket_cols, "cand").agg(
        F.count(F.lit(1)).alias("cnt"), *[F.sum(f"below{i}").alias(f"below{i}") for i in range(n_pct)])

    # The first candidate whose running count, from the values below the bracket on, reaches the rank.
    group = Window.partitionBy(*g, "measure")
    upto = group.orderBy(F.col("cand").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picks = []
    for i in range(n_pct):
        held = F.when(inside(F.col("cand"), i), F.col("cnt")).otherwise(F.lit(0))
        reached = F.sum(f"below{i}").over(group) + F.sum(held).over(upto)
        picks.append(F.when((held > 0) & (reached >= F.col(f"k{i}")) & (reached - held < F.col(f"k{i}")), F.col("cand")).alias(f"value{i}"))
    values = counted.select(*g, "measure", *picks)
    return values.groupBy(*g).agg(*[
        F.max(F.when(F.col("measure") == m, F.col(f"value{i}"))).alias(_out_name(m, pct)) for m in measures for i, pct in enumerate(percents)])


def approx_group_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    percents: Sequence[int] = (S.LOWER_PERCENT, S.UPPER_PERCENT),
    accuracy: int = S.APPROX_ACCURACY,
) -> DataFrame:
    """Approximate percentiles in one mergeable aggregate; rank error at most n/accuracy."""
    probs = [p / 100.0 for p in percents]
    aggs = []
    for name, col in measures.items():
        q = F.percentile_approx(_clean(F.col(col)), probs, accuracy)
        aggs.append(q.alias(f"_q_{name}"))
    out = df.groupBy(*group_cols).agg(*aggs)
    return out.select(
        *group_cols,
        *[F.col(f"_q_{name}")[i].alias(_out_name(name, p))
          for name in measures for i, p in enumerate(percents)],
    )
