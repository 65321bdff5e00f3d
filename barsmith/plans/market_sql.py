"""Reference SQL (DuckDB dialect) stating what the market jobs return.

Each constant is a complete query over tables registered as views under
their own names.  The exponential averages are written as a literal fold
(``list_reduce``) over each row's history, an independent formulation of
the same recursion, so the tests compare two different computations.
"""

# NaN test written on the text form: DuckDB prunes Parquet row groups by
# statistics for isnan() filters, which skips NaN rows.
def _nan(col: str) -> str:
    return f"lower(CAST({col} AS VARCHAR)) LIKE '%nan'"


CURRENT_VERSIONS_CTE = """
raw_bars AS (
  SELECT ticker, bar_date,
         CASE WHEN """ + _nan("open") + """ THEN NULL ELSE open END AS open,
         CASE WHEN """ + _nan("high") + """ THEN NULL ELSE high END AS high,
         CASE WHEN """ + _nan("low") + """ THEN NULL ELSE low END AS low,
         CASE WHEN """ + _nan("close") + """ THEN NULL ELSE close END AS close,
         volume, source, ingested_at
  FROM price_bars),
versions AS (
  SELECT *, row_number() OVER (
           PARTITION BY ticker, bar_date
           ORDER BY ingested_at DESC, source DESC NULLS LAST, close DESC NULLS LAST,
                    volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST) AS version_rank
  FROM raw_bars),
current_bars AS (
  SELECT ticker, bar_date, open, high, low, close, volume, ingested_at
  FROM versions WHERE version_rank = 1),
clean AS (
  SELECT * FROM current_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL)
"""

CLEAN_BARS = f"WITH {CURRENT_VERSIONS_CTE} SELECT * FROM clean"

_INDICATORS_FROM = """
s1 AS (
  SELECT *,
    lag(close) OVER w AS pc, lag(high) OVER w AS ph, lag(low) OVER w AS pl,
    lag(close, 5) OVER w AS pc5, lag(close, 10) OVER w AS pc10,
    list_reduce(list(close) OVER wr, lambda y, x: y + (2.0 / 11.0) * (x - y)) AS ema10,
    list_reduce(list(close) OVER wr, lambda y, x: y + (2.0 / 21.0) * (x - y)) AS ema20,
    list_reduce(list(close) OVER wr, lambda y, x: y + (2.0 / 51.0) * (x - y)) AS ema50,
    list_reduce(list(close) OVER wr, lambda y, x: y + (2.0 / 13.0) * (x - y)) AS ema12,
    list_reduce(list(close) OVER wr, lambda y, x: y + (2.0 / 27.0) * (x - y)) AS ema26,
    CASE WHEN count(*) OVER w14 = 14 THEN max(high) OVER w14 END AS hh14,
    CASE WHEN count(*) OVER w14 = 14 THEN min(low) OVER w14 END AS ll14,
    CASE WHEN count(*) OVER w20 = 20 THEN
      CASE WHEN max(close) OVER w20 = min(close) OVER w20 THEN close
           ELSE avg(close) OVER w20 END END AS m20,
    CASE WHEN count(*) OVER w20 = 20 THEN
      CASE WHEN max(close) OVER w20 = min(close) OVER w20 THEN 0.0
           ELSE stddev_samp(close) OVER w20 END END AS s20,
    CASE WHEN count(*) OVER w20 = 20 THEN sum(CAST(volume AS DOUBLE)) OVER w20 END AS vsum20
  FROM clean
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
         wr AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
s2 AS (
  SELECT *,
    CASE WHEN pc IS NULL THEN NULL ELSE greatest(close - pc, 0.0) END AS gain,
    CASE WHEN pc IS NULL THEN NULL ELSE greatest(pc - close, 0.0) END AS loss,
    CASE WHEN pc IS NULL THEN high - low
         ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
    CASE WHEN (high - ph) > (pl - low) AND (high - ph) > 0 THEN high - ph ELSE 0.0 END AS pdm,
    CASE WHEN (pl - low) > (high - ph) AND (pl - low) > 0 THEN pl - low ELSE 0.0 END AS mdm,
    ((close - low) - (high - close)) / (high - low + 1e-10) * volume AS mfv,
    CASE WHEN pc IS NULL OR pc = 0 THEN NULL ELSE close / pc - 1 END AS return_1d,
    CASE WHEN pc5 IS NULL OR pc5 = 0 THEN NULL ELSE close / pc5 - 1 END AS return_5d,
    CASE WHEN pc10 IS NULL OR pc10 = 0 THEN NULL ELSE (close / pc10 - 1) * 100 END AS roc,
    CASE WHEN pc IS NULL THEN 0 WHEN close > pc THEN volume WHEN close < pc THEN -volume
         ELSE 0 END AS obv_step,
    ema12 - ema26 AS macd
  FROM s1),
s3 AS (
  SELECT *,
    CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g,
    CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr,
    CASE WHEN count(pdm) OVER w14 = 14 THEN sum(pdm) OVER w14 END AS spdm,
    CASE WHEN count(mdm) OVER w14 = 14 THEN sum(mdm) OVER w14 END AS smdm,
    CASE WHEN count(mfv) OVER w20 = 20 THEN sum(mfv) OVER w20 END AS smfv,
    CASE WHEN count(return_1d) OVER w10 = 10 THEN stddev_samp(return_1d) OVER w10 END AS volatility_10d,
    CAST(sum(obv_step) OVER wr AS DOUBLE) AS obv,
    list_reduce(list(macd) OVER wr, lambda y, x: y + (2.0 / 10.0) * (x - y)) AS macd_signal,
    100 * (close - ll14) / (hh14 - ll14 + 1e-10) AS stoch_k
  FROM s2
  WINDOW wr AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
s4 AS (
  SELECT *,
    100 * (spdm / (atr + 1e-10)) AS plus_di,
    100 * (smdm / (atr + 1e-10)) AS minus_di
  FROM s3),
s5 AS (
  SELECT *,
    abs(plus_di - minus_di) / (plus_di + minus_di + 1e-10) * 100 AS dx,
    CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
  FROM s4
  WINDOW w3 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
indicators AS (
  SELECT ticker, bar_date, close,
    CASE WHEN g IS NULL THEN NULL ELSE 100 - 100 / (1 + g / (l + 1e-10)) END AS rsi,
    macd, macd_signal, macd - macd_signal AS macd_hist,
    stoch_k, stoch_d, roc,
    CASE WHEN hh14 IS NULL THEN NULL
         WHEN hh14 - close = 0 THEN 0.0
         ELSE -100 * ((hh14 - close) / (hh14 - ll14 + 1e-10)) END AS williams_r,
    ema10, ema20, ema50,
    CASE WHEN count(dx) OVER w14 = 14 THEN avg(dx) OVER w14 END AS adx,
    m20 + 2 * s20 AS bb_upper, m20 - 2 * s20 AS bb_lower,
    (close - (m20 - 2 * s20)) / ((m20 + 2 * s20) - (m20 - 2 * s20) + 1e-10) AS bb_percent,
    atr, obv,
    CASE WHEN vsum20 IS NULL THEN NULL ELSE smfv / (vsum20 + 1e-10) END AS cmf,
    return_1d, return_5d, volatility_10d,
    (close - m20) / (s20 + 1e-10) AS zscore_close,
    tr AS true_range, plus_di, minus_di
  FROM s5
  WINDOW w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
flags AS (
  SELECT *,
    coalesce(rsi < 40 AND ema20 > ema50, false) AS buy_signal,
    coalesce(rsi > 60 AND ema20 < ema50, false) AS sell_signal
  FROM indicators),
features AS (
  SELECT *,
    CAST(coalesce(lead(CAST(buy_signal AS INTEGER)) OVER w, 0) AS INTEGER) AS buy_signal_future,
    CAST(coalesce(lead(CAST(sell_signal AS INTEGER)) OVER w, 0) AS INTEGER) AS sell_signal_future
  FROM flags
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date))
"""

HISTORY_FEATURES_CTE = CURRENT_VERSIONS_CTE + "," + _INDICATORS_FROM


def _over_history(cols: str) -> str:
    return f"WITH {HISTORY_FEATURES_CTE} SELECT ticker, bar_date, {cols} FROM features"


RSI = _over_history("rsi")
EMA = _over_history("ema10, ema20, ema50")
MACD = _over_history("macd, macd_signal, macd_hist")
STOCHASTIC = _over_history("stoch_k, stoch_d")
ROC = _over_history("roc")
WILLIAMS_R = _over_history("williams_r")
TRUE_RANGE = _over_history("true_range")
ATR = _over_history("atr")
DIRECTIONAL_INDEX = _over_history("plus_di, minus_di")
ADX = _over_history("adx")
BOLLINGER = _over_history("bb_upper, bb_lower, bb_percent")
OBV = _over_history("obv")
CMF = _over_history("cmf")
RETURNS = _over_history("return_1d, return_5d")
VOLATILITY_10D = _over_history("volatility_10d")
ZSCORE_CLOSE = _over_history("zscore_close")
RULE_SIGNALS = _over_history("buy_signal, sell_signal")
NEXT_BAR_LABELS = _over_history("buy_signal_future, sell_signal_future")

SIGNAL_DAYS = f"""WITH {HISTORY_FEATURES_CTE}
SELECT ticker, bar_date, CASE WHEN buy_signal THEN 'BUY' ELSE 'SELL' END AS signal, close, rsi
FROM features WHERE buy_signal OR sell_signal"""

SIGNAL_BREADTH = f"""WITH {HISTORY_FEATURES_CTE}
SELECT bar_date, count(*) AS tickers, count(*) FILTER (WHERE buy_signal) AS buys,
       count(*) FILTER (WHERE sell_signal) AS sells,
       count(*) FILTER (WHERE buy_signal) - count(*) FILTER (WHERE sell_signal) AS net
FROM features GROUP BY bar_date"""

FEATURE_COLUMNS_SQL = """close, rsi, macd, macd_signal, macd_hist, stoch_k, stoch_d, roc,
  williams_r, ema10, ema20, ema50, adx, bb_upper, bb_lower, bb_percent, atr, obv, cmf,
  return_1d, return_5d, volatility_10d, zscore_close, buy_signal, sell_signal,
  buy_signal_future, sell_signal_future"""

LOOKBACK_CTE = CURRENT_VERSIONS_CTE.replace(
    "FROM price_bars)",
    "FROM price_bars WHERE bar_date BETWEEN "
    "(SELECT CAST(max(bar_date) - INTERVAL 48 MONTH AS DATE) FROM price_bars) "
    "AND (SELECT max(bar_date) FROM price_bars))") + "," + _INDICATORS_FROM

FEATURE_TABLE = f"WITH {LOOKBACK_CTE} SELECT ticker, bar_date, {FEATURE_COLUMNS_SQL} FROM features"

LATEST_FEATURES = f"""WITH {LOOKBACK_CTE}
SELECT ticker, bar_date, close, rsi, macd, ema20, ema50, adx, atr, bb_percent, buy_signal, sell_signal
FROM features QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) = 1"""

BAR_CLEAN = f"""SELECT * FROM price_bars
WHERE open IS NOT NULL AND NOT {_nan("open")} AND high IS NOT NULL AND NOT {_nan("high")}
  AND low IS NOT NULL AND NOT {_nan("low")} AND close IS NOT NULL AND NOT {_nan("close")}
  AND volume IS NOT NULL"""

BAR_INGEST = CLEAN_BARS

BAR_QUARANTINE = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT *, CASE WHEN open IS NULL THEN 'open' WHEN high IS NULL THEN 'high'
               WHEN low IS NULL THEN 'low' WHEN close IS NULL THEN 'close'
               ELSE 'volume' END AS reason
FROM current_bars
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL"""

BAR_QUALITY_REPORT = f"""WITH {CURRENT_VERSIONS_CTE},
distinct_rows AS (SELECT ticker, bar_date, count(*) AS n FROM (SELECT DISTINCT * FROM price_bars) GROUP BY 1, 2),
raw_counts AS (SELECT ticker, count(*) AS raw_rows FROM price_bars GROUP BY 1),
flagged AS (
  SELECT ticker, bar_date,
         open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         AND volume IS NOT NULL AS ok
  FROM current_bars)
SELECT r.ticker, r.raw_rows,
       r.raw_rows - (SELECT sum(n) FROM distinct_rows d WHERE d.ticker = r.ticker) AS copies,
       (SELECT count(*) FROM distinct_rows d WHERE d.ticker = r.ticker AND n >= 2) AS corrected_bars,
       (SELECT count(*) FROM flagged f WHERE f.ticker = r.ticker AND NOT ok) AS rejected_bars,
       (SELECT count(*) FROM flagged f WHERE f.ticker = r.ticker AND ok) AS clean_bars,
       (SELECT min(bar_date) FROM flagged f WHERE f.ticker = r.ticker AND ok) AS first_date,
       (SELECT max(bar_date) FROM flagged f WHERE f.ticker = r.ticker AND ok) AS last_date
FROM raw_counts r"""

AS_OF_BOUNDS = """(SELECT max(bar_date) FROM price_bars)"""

BAR_SCAN = """SELECT b.* FROM price_bars b
WHERE b.ticker IN (SELECT ticker FROM watchlist WHERE active)
  AND b.bar_date BETWEEN (SELECT CAST(max(bar_date) - INTERVAL 48 MONTH AS DATE) FROM price_bars)
                     AND (SELECT max(bar_date) FROM price_bars)"""

EMPTY_TICKERS = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT ticker, list_name FROM watchlist
WHERE active AND ticker NOT IN (SELECT ticker FROM clean)"""

LATEST_BAR = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT ticker, bar_date, close, volume FROM clean
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) = 1"""

TICKER_COVERAGE = f"""WITH {CURRENT_VERSIONS_CTE}
SELECT ticker, count(*) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(*) >= 56 AS trainable
FROM clean
WHERE bar_date BETWEEN (SELECT CAST(max(bar_date) - INTERVAL 48 MONTH AS DATE) FROM price_bars)
                   AND (SELECT max(bar_date) FROM price_bars)
GROUP BY ticker"""
