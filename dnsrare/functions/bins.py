"""Discretize a value against an ordered list of cuts.

bin(v, cuts) is the smallest 0-based position i with v <= cuts[i], or -1
when v exceeds every cut.  Repeated cuts are allowed and a value equal to a
cut takes the lower position.  Spark's Bucketizer differs on both counts
(it puts a value equal to a split in the upper bucket and rejects repeated
splits), so the cuts are written into a CASE chain of literals that stays
inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_of(value, cuts: Sequence[float]) -> Column:
    """Bin of ``value`` against literal ``cuts``; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for i, cut in enumerate(cuts):
        lit = F.lit(float(cut)) if not math.isinf(cut) else F.lit(float("inf"))
        cond = v <= lit
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if expr is None:
        return F.when(v.isNotNull(), F.lit(-1)).cast("int")
    return F.when(v.isNotNull(), expr.otherwise(F.lit(-1))).cast("int")
