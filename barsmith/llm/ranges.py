"""Range partitioning by splitters taken from a weighted sample of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 1 << 16


def sampled_splitters(rows: DataFrame, key: Column, weight: Column, ranges: int,
                      sample_per_range: int = 200) -> list[int]:
    """``ranges`` - 1 ascending keys that divide the total ``weight`` about equally.

    Rows enter the sample with a chance proportional to their weight, by a hash
    of the key, so a repeated run takes the same ones.  A key that weighs more
    than a range occurs several times.
    """
    total = rows.agg(F.sum(weight)).first()[0] or 0
    if ranges < 2 or not total:
        return []
    rate = float(ranges * sample_per_range) / float(total)
    draw = F.pmod(F.xxhash64(F.lit("sample"), key, *(F.col(f"`{c}`") for c in rows.columns)),
                  F.lit(1 << 30)) / float(1 << 30)
    cuts = [i / ranges for i in range(1, ranges)]
    sample = rows.where(draw < weight * rate)
    return sample.agg(F.percentile_approx(key, cuts, 20 * ranges)).first()[0] or []


def range_of(key: Column, splitters: list[int], spread: Column) -> Column:
    """Number of the range that ``key`` falls into, from 0; null keys fall into the first.

    Rows of a key that fills several ranges are spread over them by ``spread``,
    a hash.
    """
    if not splitters:
        return F.lit(0)
    cuts = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))))
    count = F.lit(len(splitters))

    def passed(is_below) -> Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            (at + step <= count) & is_below(F.element_at(cuts, F.least(at + step, count))),
            at + step).otherwise(at))

    up_to = passed(lambda cut: cut <= key)
    repeated = [a for a, b in zip(splitters, splitters[1:], strict=False) if a == b]
    if not repeated:
        return up_to
    below = passed(lambda cut: cut < key)
    return F.when(key.isin(sorted(set(repeated))),
                  below + 1 + F.pmod(spread, up_to - below).cast("int")).otherwise(up_to)
