"""The breakpoint index as Column expressions.

The band lookup compiles to one ``CASE WHEN`` chain per pollutant on double
literals, so the whole index stays inside whole-stage generated code: no UDF,
no join against a band table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline.standard import CATEGORY_LIMITS

Band = tuple[float, float, float, float]


def _band_chain(x: Column, bands: Sequence[Band], otherwise: Column) -> Column:
    expr = None
    for c_lo, c_hi, i_lo, i_hi in bands:
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        value = F.lit(slope) * (x - F.lit(c_lo)) + F.lit(i_lo)
        cond = (x >= F.lit(c_lo)) & (x <= F.lit(c_hi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(otherwise)


def sub_index(x: Column, bands: Sequence[Band], gaps: str = "zero") -> Column:
    """Linear interpolation of a concentration within its inclusive band.

    NULL stays NULL; above the last band gives 500. A value between two bands
    gives 0 with ``gaps="zero"``, or is truncated to the integer below and
    looked up again with ``gaps="truncate"``.
    """
    top = bands[-1][1]
    if gaps == "zero":
        fallback = F.lit(0.0)
    elif gaps == "truncate":
        fallback = _band_chain(F.floor(x).cast("double"), bands, F.lit(0.0))
    else:
        raise ValueError(f"gaps must be 'zero' or 'truncate', not {gaps!r}")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > F.lit(top), F.lit(500.0)).otherwise(
        _band_chain(x, bands, fallback)
    )


def overall_index(sub_indices: Sequence[Column]) -> Column:
    """Largest non-NULL sub-index; NULL when all are NULL."""
    return F.greatest(*sub_indices)


def index_category(aqi: Column, on_null: int | None = 4) -> Column:
    """Category 0-4 with inclusive upper limits; a NULL index gets ``on_null``."""
    expr = None
    for code, limit in enumerate(CATEGORY_LIMITS):
        cond = aqi <= F.lit(limit)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = expr.when(aqi.isNotNull(), F.lit(len(CATEGORY_LIMITS)))
    fallback = F.lit(None).cast("int") if on_null is None else F.lit(on_null)
    return expr.otherwise(fallback).cast("int")
