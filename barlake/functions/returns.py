"""Forward log return and dead-zone label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.parse import nan_to_null


def forward_log_return(p, q) -> Column:
    """ln(q / p) for a price p and a later price q, with the zero-price rules.

    NaN counts as missing. A move from 0 to a positive price is +infinity, a move from
    a non-zero price to 0 is -infinity; 0 to 0 (or to a negative price) and ratios
    below zero are NULL. Two negative prices have a finite return.
    """
    p = nan_to_null(p)
    q = nan_to_null(q)
    ratio = q / p
    return (
        F.when(p.isNull() | q.isNull(), F.lit(None).cast("double"))
        .when(p == 0, F.when(q > 0, F.lit(float("inf"))))
        .when(q == 0, F.lit(float("-inf")))
        .when(ratio < 0, F.lit(None).cast("double"))
        .otherwise(F.log(ratio))
    )


def deadzone_label(ret, epsilon, fill: bool = False) -> Column:
    """1 above +epsilon, 0 below -epsilon, NULL inside the dead zone (bounds included).

    The 0 branch is tested first, so with a negative epsilon a return that satisfies
    both conditions is labelled 0. With ``fill`` every NULL label (dead zone, unknown
    return, or the last rows of a series whose future is unknown) becomes 0.
    ``epsilon`` is a number or a column (a per-row dead zone).
    """
    r = nan_to_null(ret)
    eps = epsilon if isinstance(epsilon, Column) else F.lit(float(epsilon))
    label = F.when(r < -eps, F.lit(0)).when(r > eps, F.lit(1)).cast("long")
    if fill:
        label = F.coalesce(label, F.lit(0).cast("long"))
    return label
