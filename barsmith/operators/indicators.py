"""Technical indicators of bar series, as window functions per ticker.

All indicators count rows, not calendar days, and see each ticker alone in
bar order.  Trailing aggregates are NULL until all of their inputs exist.
``indicator_frame`` builds every indicator in a handful of window layers; the
first computes row numbers, and all later ones order by ``(block, bar)`` so
they share a single sort (see :mod:`barsmith.functions.ewm`).  Selecting a
subset of the columns lets the optimizer prune the rest.

The definitions follow the project's conventions, which differ from some
textbook forms: RSI, ATR and ADX use simple means rather than Wilder
smoothing, and the directional indicators divide a 14-row *sum* of
directional movement by the *mean* true range, so they run ``period`` times
the usual scale (the factor cancels in ADX).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import (EPS, no_negative_zero, ratio_change, roll, running,
                                        trailing)
from barsmith.functions.ewm import BlockLayout, block_rows, decay, share_block


@dataclass(frozen=True)
class IndicatorParams:
    rsi_period: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    stoch_k: int = 14
    stoch_d: int = 3
    roc_period: int = 10
    williams_period: int = 14
    ema_spans: tuple[int, ...] = (10, 20, 50)
    adx_period: int = 14
    bb_period: int = 20
    bb_std: float = 2.0
    atr_period: int = 14
    cmf_period: int = 20
    return_periods: tuple[int, ...] = (1, 5)
    volatility_period: int = 10
    zscore_period: int = 20


DEFAULT = IndicatorParams()

INDICATOR_COLUMNS = [
    "rsi", "macd", "macd_signal", "macd_hist", "stoch_k", "stoch_d", "roc", "williams_r",
    "ema10", "ema20", "ema50", "adx", "bb_upper", "bb_lower", "bb_percent", "atr", "obv",
    "cmf", "return_1d", "return_5d", "volatility_10d", "zscore_close",
    "true_range", "plus_di", "minus_di",
]


def _c(name: str) -> Column:
    return F.col(name)


def indicator_frame(bars: DataFrame, key: str = "ticker", order: str = "bar_date",
                    p: IndicatorParams = DEFAULT) -> DataFrame:
    """Bars with every indicator column appended.

    The windows share one shuffle by ``key``, whose partitions follow the
    session's shuffle setting and the size of the data.

    ``bars`` must hold one row per ``(key, order)`` with non-null ``open``,
    ``high``, ``low``, ``close`` and ``volume``.  Internal helper columns
    start with an underscore and are dropped at the end.
    """
    close_spans = sorted(set(p.ema_spans) | {p.macd_fast, p.macd_slow})
    groups = share_block([*close_spans, p.macd_signal])
    layouts = {}
    for i, g in enumerate(groups):
        lay = BlockLayout(key, order, block_rows(g), prefix=f"_e{i}")
        for s in g:
            layouts[s] = lay
    main = layouts[max(close_spans)]
    ws = main.series  # every later window orders like this: one shared sort

    rn = F.row_number().over(Window.partitionBy(key).orderBy(order))
    df = bars.withColumn("_rn", rn)
    cols = {}
    for lay in {id(v): v for v in layouts.values()}.values():
        cols.update(lay.columns(_c("_rn")))
    df = df.withColumns(cols)

    # Layer 1: offsets and trailing extremes of the raw prices.
    lag_periods = sorted({1, p.roc_period, *p.return_periods})
    layer = {f"_pc{k}": F.lag("close", k).over(ws) for k in lag_periods}
    layer.update({
        "_ph": F.lag("high", 1).over(ws),
        "_pl": F.lag("low", 1).over(ws),
        "_x1": F.first("close").over(running(ws)),
    })
    for n in sorted({p.stoch_k, p.williams_period}):
        layer[f"_hh{n}"] = roll(F.max, "high", ws, n)
        layer[f"_ll{n}"] = roll(F.min, "low", ws, n)
    for n in sorted({p.bb_period, p.zscore_period}):
        layer[f"_m{n}"] = roll(F.avg, "close", ws, n)
        layer[f"_s{n}"] = roll(F.stddev_samp, "close", ws, n)
        layer[f"_flat{n}"] = roll(F.max, "close", ws, n) == roll(F.min, "close", ws, n)
    df = df.withColumns(layer)

    pc = _c("_pc1")
    change = _c("close") - pc
    gain = F.when(pc.isNotNull(), F.greatest(change, F.lit(0.0)))
    loss = F.when(pc.isNotNull(), F.greatest(-change, F.lit(0.0)))
    tr = F.greatest(_c("high") - _c("low"), F.abs(_c("high") - pc), F.abs(_c("low") - pc))
    up = _c("high") - _c("_ph")
    dn = _c("_pl") - _c("low")
    plus_dm = F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0))
    minus_dm = F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0))
    mf_mult = ((_c("close") - _c("low")) - (_c("high") - _c("close"))) / (
        _c("high") - _c("low") + F.lit(EPS))
    step = F.when(_c("close") > pc, _c("volume")).when(_c("close") < pc, -_c("volume")) \
        .otherwise(F.lit(0)).cast("long")

    # Layer 2: trailing means and sums of derived series, running totals and
    # within-block sums of the exponential averages of close.
    layer = {
        "_g": roll(F.avg, gain, ws, p.rsi_period),
        "_l": roll(F.avg, loss, ws, p.rsi_period),
        "true_range": tr,
        "atr": roll(F.avg, tr, ws, p.atr_period),
        "_atr_dx": roll(F.avg, tr, ws, p.adx_period),
        "_pdm": roll(F.sum, plus_dm, ws, p.adx_period),
        "_mdm": roll(F.sum, minus_dm, ws, p.adx_period),
        "_mfv": roll(F.sum, mf_mult * _c("volume"), ws, p.cmf_period),
        "_vsum": roll(F.sum, _c("volume").cast("double"), ws, p.cmf_period),
        "obv": F.sum(step).over(running(ws)).cast("double"),
    }
    for k in p.return_periods:
        layer[f"return_{k}d"] = ratio_change(_c("close"), _c(f"_pc{k}"))
    layer["roc"] = ratio_change(_c("close"), _c(f"_pc{p.roc_period}")) * F.lit(100.0)
    ret1 = ratio_change(_c("close"), pc)
    layer[f"volatility_{p.volatility_period}d"] = roll(F.stddev_samp, ret1, ws, p.volatility_period)
    for s in close_spans:
        layer[f"_es{s}"] = layouts[s].local_sum("close", "_x1", s)
    df = df.withColumns(layer)

    k_line = F.lit(100.0) * (_c("close") - _c(f"_ll{p.stoch_k}")) / (
        _c(f"_hh{p.stoch_k}") - _c(f"_ll{p.stoch_k}") + F.lit(EPS))
    plus_di = F.lit(100.0) * (_c("_pdm") / (_c("_atr_dx") + F.lit(EPS)))
    minus_di = F.lit(100.0) * (_c("_mdm") / (_c("_atr_dx") + F.lit(EPS)))
    dx = F.abs(plus_di - minus_di) / (plus_di + minus_di + F.lit(EPS)) * F.lit(100.0)

    # Layer 3: carried block values of the averages, and means of derived lines.
    layer = {
        "stoch_k": k_line,
        "stoch_d": roll(F.avg, k_line, ws, p.stoch_d),
        "plus_di": plus_di,
        "minus_di": minus_di,
        "adx": roll(F.avg, dx, ws, p.adx_period),
    }
    for s in close_spans:
        layer[f"_el{s}"] = layouts[s].local_value(f"_es{s}", s)
    df = df.withColumns(layer)
    df = df.withColumns({f"_ema{s}": layouts[s].smoothed("close", "_x1", f"_el{s}", s)
                         for s in close_spans})

    # The MACD line starts at exactly 0 (both averages start at the first
    # close), so it is already centred on its first value.
    sig = p.macd_signal
    lay = layouts[sig]
    df = df.withColumns({"macd": _c(f"_ema{p.macd_fast}") - _c(f"_ema{p.macd_slow}"),
                         "_zero": F.lit(0.0)})
    df = df.withColumn("_ss", lay.local_sum("macd", "_zero", sig))
    df = df.withColumn("_sl", lay.local_value("_ss", sig))
    df = df.withColumn("macd_signal", lay.smoothed("macd", "_zero", "_sl", sig))

    bb, z = p.bb_period, p.zscore_period
    m_bb = F.when(_c(f"_flat{bb}"), _c("close")).otherwise(_c(f"_m{bb}"))
    s_bb = F.when(_c(f"_flat{bb}"), F.lit(0.0)).otherwise(_c(f"_s{bb}"))
    m_z = F.when(_c(f"_flat{z}"), _c("close")).otherwise(_c(f"_m{z}"))
    s_z = F.when(_c(f"_flat{z}"), F.lit(0.0)).otherwise(_c(f"_s{z}"))
    upper = m_bb + F.lit(p.bb_std) * s_bb
    lower = m_bb - F.lit(p.bb_std) * s_bb
    hh_w, ll_w = _c(f"_hh{p.williams_period}"), _c(f"_ll{p.williams_period}")
    out = {
        "macd_hist": _c("macd") - _c("macd_signal"),
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_percent": (_c("close") - lower) / (upper - lower + F.lit(EPS)),
        "zscore_close": (_c("close") - m_z) / (s_z + F.lit(EPS)),
        "williams_r": no_negative_zero(
            F.lit(-100.0) * ((hh_w - _c("close")) / (hh_w - ll_w + F.lit(EPS)))),
        "rsi": F.when(_c("_g").isNotNull(),
                      F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + _c("_g") / (_c("_l") + F.lit(EPS)))),
        "cmf": _c("_mfv") / (_c("_vsum") + F.lit(EPS)),
    }
    for s in p.ema_spans:
        out[f"ema{s}"] = _c(f"_ema{s}")
    df = df.withColumns(out)
    keep_internal = [main.blk]
    return df.drop(*[c for c in df.columns if c.startswith("_") and c not in keep_internal])


__all__ = ["IndicatorParams", "DEFAULT", "indicator_frame",
           "INDICATOR_COLUMNS", "trailing", "decay"]
