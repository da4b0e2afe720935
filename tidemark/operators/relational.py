"""Relational building blocks: legs, windows, latest rows, rules, facets and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def double_entry(df: DataFrame, payer: str, payee: str, amount: str, ts: str,
                 account: str = "account_no") -> DataFrame:
    """Two ledger legs per payment in one scan: a credit to ``payee`` and a debit from ``payer``.

    Output columns: ``account``, ``ts``, ``credit`` (amount or NULL), ``debit`` (amount or NULL).
    ``inline(array(...))`` expands the row in place; no union, so the input is read once.
    """
    legs = F.array(
        F.struct(F.col(payee).alias(account), F.col(ts).alias(ts),
                 F.col(amount).alias("credit"), F.lit(None).cast("double").alias("debit")),
        F.struct(F.col(payer).alias(account), F.col(ts).alias(ts),
                 F.lit(None).cast("double").alias("credit"), F.col(amount).alias("debit")),
    )
    return df.select(F.inline(legs))


def tumble(df: DataFrame, ts: str, size: str, keys: Sequence, aggs: Sequence[Column],
           start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Tumbling event-time windows aligned to the epoch, half-open ``[start, end)``.

    Works on batch and streaming DataFrames alike; partial aggregation happens map-side.
    """
    g = df.groupBy(F.window(ts, size).alias("_w"), *keys).agg(*aggs)
    rest = [c for c in g.columns if c != "_w"]
    return g.select(F.col("_w.start").alias(start), F.col("_w.end").alias(end), *rest)


def rollup_windows(df: DataFrame, window_start: str, window_end: str, size: str,
                   keys: Sequence, aggs: Sequence[Column],
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Roll finished windows into coarser tumbling windows.

    A row joins the coarse window holding its whole fine window: windowing on the fine
    window's last instant (its end minus one microsecond, as ``window_time`` defines it)
    rather than on ``window_end`` keeps a row ending on a boundary in the earlier window.
    """
    wt = F.col(window_end) - F.expr("INTERVAL '0.000001' SECOND")
    g = df.groupBy(F.window(wt, size).alias("_w"), *keys).agg(*aggs)
    rest = [c for c in g.columns if c != "_w"]
    return g.select(F.col("_w.start").alias(start), F.col("_w.end").alias(end), *rest)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The last row per key by ``order`` (lexicographic; later columns break ties).

    ``max(struct(order..., row))`` is an aggregate, so it combines map-side: a hot key
    costs one partial row per task, not a sort of all its rows. Identical rows are one
    candidate. An empty ``keys`` gives the single last row of the table.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = [(_c(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    g = df.groupBy(*keys).agg(F.max(packed).alias("_m"))
    return g.select(*keys, *[F.col("_m._row").getField(c).alias(c) for c in rest])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row per key by ``order``; the mirror of :func:`latest_by`."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = [(_c(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    g = df.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return g.select(*keys, *[F.col("_m._row").getField(c).alias(c) for c in rest])


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered rules, first match wins: ``[(condition, value), ...]`` as one CASE."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)


def rates(flag: str) -> list[Column]:
    """Pass/fail counts of a boolean ``flag`` and their percentages of all rows.

    A NULL flag counts in the total only, so the two percentages need not sum to 100.
    """
    ok = F.count_if(F.col(flag) == F.lit(False))
    bad = F.count_if(F.col(flag) == F.lit(True))
    total = F.count(F.lit(1))
    return [
        (ok.cast("double") * 100.0 / total).alias("yield_percent"),
        (bad.cast("double") * 100.0 / total).alias("defect_rate"),
        ok.alias("ok_count"),
        bad.alias("defect_count"),
        total.alias("total_count"),
    ]


def facet_filter(df: DataFrame, **facets: Sequence | None) -> DataFrame:
    """IN-list filter per column; an empty or missing list means no filter on that column."""
    out = df
    for col, values in facets.items():
        if values:
            out = out.where(F.col(col).isin(list(values)))
    return out


def most_recent(df: DataFrame, order: Sequence[str], n: int | None) -> DataFrame:
    """The newest ``n`` rows by ``order`` (descending), or all rows when ``n`` is None.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps ``n`` rows and one task
    merges ``n * tasks`` rows, so the cost stays bounded by ``n``.
    """
    if n is None:
        return df
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def sorted_distinct(col: str) -> Column:
    """Sorted distinct non-NULL values of ``col`` as an array aggregate."""
    return F.array_sort(F.collect_set(F.col(col)))


def position_in(col: str, order: Sequence[str]) -> Column:
    """1-based position of ``col`` in a fixed business order; NULL for unknown values."""
    arr = F.array(*[F.lit(v) for v in order])
    pos = F.array_position(arr, F.col(col)).cast("int")
    return F.when(pos > 0, pos)


def update_from(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of matching target rows with ``updates``; others keep their values.

    ``updates`` must hold at most one row per key.
    """
    keys = list(keys)
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in columns],
                       F.lit(True).alias("_matched"))
    j = target.join(u, keys, "left")
    for c in columns:
        j = j.withColumn(c, F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)))
    return j.select(*target.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Multiset union by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
