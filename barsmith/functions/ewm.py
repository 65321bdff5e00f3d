"""Exponential smoothing as window functions.

``y1 = x1`` and ``yt = (1 - a) * y(t-1) + a * xt`` with ``a = 2 / (span + 1)``
is a recursion, which Spark's window functions cannot express directly.
Unrolled, with ``b = 1 - a`` and ``u = x - x1``::

    yt = x1 + sum_{i<=t} a * b**(t-i) * u_i

Each series is cut into blocks of ``B`` rows, where ``b**B`` is below 1e-18.
Inside a block the sum is a running sum of ``a * u * b**-j`` (``j`` is the
row's position in the block) scaled back by ``b**j``.  The previous block's
final value is carried in with weight ``b**j``; anything older weighs less
than 1e-18 and is dropped.  The result is linear in the row count, needs no
Python and agrees with the recursion to rounding.  Centering on ``x1`` keeps
a constant series exactly constant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-18
MAX_SCALE = 1e250  # b**-B must stay well inside the double range


def decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def block_rows(spans) -> int:
    """Smallest block length after which every span's weight is negligible."""
    worst = max(decay(s) for s in spans)
    if worst <= 0.0:
        return 1
    return max(1, math.ceil(math.log(NEGLIGIBLE) / math.log(worst)))


def share_block(spans) -> list[list[float]]:
    """Group spans that can share one block length without overflow."""
    groups: list[list[float]] = []
    for s in sorted(set(spans), reverse=True):
        for g in groups:
            b = decay(s)
            if b <= 0.0 or block_rows(g) * -math.log(b) < math.log(MAX_SCALE):
                g.append(s)
                break
        else:
            groups.append([s])
    return groups


class BlockLayout:
    """Row blocks of one series ordering, shared by several smoothings.

    ``rn`` must be the 1-based row number of each row within its series.
    Windows over ``(key, blk) order by order`` and ``key order by (blk, order)``
    need the same sort, so every smoothing after the first costs no new sort.
    """

    def __init__(self, key: str, order: str, block: int, prefix: str = "_e"):
        self.key, self.order, self.block = key, order, block
        self.blk, self.pos = f"{prefix}_blk", f"{prefix}_pos"
        self.series = Window.partitionBy(key).orderBy(self.blk, order)
        self.in_block = Window.partitionBy(key, self.blk).orderBy(order)

    def columns(self, rn: Column) -> dict[str, Column]:
        zero_based = rn - F.lit(1)
        return {self.blk: F.floor(zero_based / F.lit(self.block)).cast("long"),
                self.pos: (F.pmod(zero_based, F.lit(self.block)) + F.lit(1)).cast("int")}

    def first_value(self, col: str) -> Column:
        return F.first(F.col(col)).over(
            self.series.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def local_sum(self, col: str, first: str, span: float) -> Column:
        """Within-block running sum of scaled, centred inputs (step 1)."""
        a = 2.0 / (span + 1.0)
        b = 1.0 - a
        if b <= 0.0:
            return F.lit(0.0)
        scaled = F.lit(a) * (F.col(col) - F.col(first)) * F.pow(F.lit(b), -F.col(self.pos))
        return F.sum(scaled).over(
            self.in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def local_value(self, summed: str, span: float) -> Column:
        """Scale the block sum back: the block's own contribution (step 2)."""
        b = decay(span)
        if b <= 0.0:
            return F.lit(0.0)
        return F.pow(F.lit(b), F.col(self.pos)) * F.col(summed)

    def smoothed(self, col: str, first: str, local: str, span: float) -> Column:
        """Add the carried block-end value to get the smoothed series (step 3)."""
        b = decay(span)
        if b <= 0.0:
            return F.col(col)
        carry = F.last(F.when(F.col(self.pos) == self.block, F.col(local)), ignorenulls=True) \
            .over(self.series.rowsBetween(Window.unboundedPreceding, -1))
        return F.col(first) + F.col(local) + F.pow(F.lit(b), F.col(self.pos)) * F.coalesce(
            carry, F.lit(0.0))
