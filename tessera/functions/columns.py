"""Scalar column builders: normalisation, bands, flags, safe ratios, hash keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Trimmed, lower-cased text (category spelling variants collapse)."""
    return F.lower(F.trim(col_of(c)))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def band(c: str | Column, edges: Sequence[float]) -> Column:
    """Left-closed bands numbered 0..len(edges): value < e0 is 0,
    e0 <= value < e1 is 1, ..., >= last edge is len(edges). NULL stays NULL."""
    c = col_of(c)
    expr = F.when(c < edges[0], F.lit(0))
    for i, edge in enumerate(edges[1:], start=1):
        expr = expr.when(c < edge, F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(edges)))


def indicator(pred: Column, yes=True, no=False) -> Column:
    """Two-way flag; a NULL predicate takes the 'no' branch."""
    return F.when(pred, F.lit(yes)).otherwise(F.lit(no))


def decode_values(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Code to label through a literal map; unknown codes get `default`."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    value = F.try_element_at(lookup, col_of(c))
    return value if default is None else F.coalesce(value, F.lit(default))


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean across columns, skipping NULLs; NULL when all are missing."""
    cs = [col_of(c).cast("double") for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cs), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def row_count_present(cols: Sequence[str | Column]) -> Column:
    return sum((col_of(c).isNotNull().cast("int") for c in cols), F.lit(0))


def md5_key_hash(key: str | Column, seed: int = 42) -> Column:
    """Integer of the first 8 hex digits of md5('<seed>:<key>').

    A deterministic, row-order-free pseudo-random number per key; the same
    value can be computed by any engine with md5.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def to_bool_text(c: str | Column) -> Column:
    """Lenient boolean parse of text: true/t/yes/y/on/1 and false/f/no/n/off/0."""
    v = normalized(c)
    return (F.when(v.isin("true", "t", "yes", "y", "on", "1"), F.lit(True))
            .when(v.isin("false", "f", "no", "n", "off", "0"), F.lit(False)))
