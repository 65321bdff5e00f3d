"""Reference SQL (DuckDB dialect) for the trade-log jobs.

Pairing is stated as the position walk's fixed point: a row changes the
position exactly when its signal differs from the previous changing row's
(flat at the start), written with a recursive-free lag over the BUY/SELL
rows after removing repeats.
"""

from barsmith.plans.market_sql import HISTORY_FEATURES_CTE

PRICE = r"TRY_CAST(regexp_extract(close_text, '(\d+\.\d+)', 1) AS DOUBLE)"

ORDERED_LOG_CTE = f"""
ordered AS (
  SELECT ticker, row_number() OVER (
           PARTITION BY ticker
           ORDER BY log_date, run_id, signal, close_text NULLS FIRST, accuracy NULLS FIRST) AS seq,
         log_date, run_id, signal, {PRICE} AS price, accuracy,
         count(*) OVER (PARTITION BY ticker) AS n_rows
  FROM signal_log)
"""

PRICE_FROM_TEXT = f"SELECT DISTINCT close_text, {PRICE} AS price FROM signal_log"

ORDERED_SIGNAL_LOG = f"""WITH {ORDERED_LOG_CTE}
SELECT ticker, seq, log_date, run_id, signal, price, accuracy FROM ordered"""

_WALK = """
bs AS (SELECT * FROM {src} WHERE signal IN ('BUY', 'SELL')),
eff AS (
  SELECT * FROM (
    SELECT *, coalesce(lag(signal) OVER (PARTITION BY ticker ORDER BY {order}), 'SELL') AS prev
    FROM bs) WHERE signal <> prev),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {order}) AS n,
         lead(signal) OVER (PARTITION BY ticker ORDER BY {order}) AS next_signal,
         lead({date}) OVER (PARTITION BY ticker ORDER BY {order}) AS exit_date,
         lead({price}) OVER (PARTITION BY ticker ORDER BY {order}) AS exit_price
  FROM eff),
trips AS (
  SELECT ticker, CAST((n + 1) / 2 AS BIGINT) AS trip_no, {date} AS entry_date,
         {price} AS entry_price, exit_date, exit_price, exit_price - {price} AS pnl
  FROM numbered WHERE signal = 'BUY' AND next_signal = 'SELL')
"""

LOG_TRIPS_CTE = ORDERED_LOG_CTE + "," + _WALK.format(
    src="ordered", order="seq", date="log_date", price="price")

ROUND_TRIPS = f"WITH {LOG_TRIPS_CTE} SELECT * FROM trips"

PNL_SUMMARY = f"""WITH {LOG_TRIPS_CTE}
SELECT count(*) AS total_trades, coalesce(sum(pnl), 0.0) AS total_pnl,
       100.0 * count(*) FILTER (WHERE pnl > 0) / count(*) AS win_ratio_pct
FROM trips HAVING count(*) > 0"""

WIN_RATIO = f"""WITH {LOG_TRIPS_CTE}
SELECT t.ticker,
       coalesce(100.0 * (SELECT count(*) FROM trips p WHERE p.ticker = t.ticker AND p.pnl > 0)
                / nullif((SELECT count(*) FROM trips p WHERE p.ticker = t.ticker), 0), 0.0)
         AS win_ratio_pct
FROM (SELECT DISTINCT ticker FROM signal_log) t"""

OPEN_POSITIONS = f"""WITH {LOG_TRIPS_CTE}
SELECT ticker, log_date AS entry_date, price AS entry_price, n_rows - seq AS log_rows
FROM numbered WHERE signal = 'BUY' AND next_signal IS NULL"""

TICKER_PNL = f"""WITH {LOG_TRIPS_CTE}
SELECT ticker, count(*) AS trades, count(*) FILTER (WHERE pnl > 0) AS wins,
       coalesce(sum(pnl), 0.0) AS total_pnl, min(entry_date) AS first_entry,
       max(exit_date) AS last_exit
FROM trips GROUP BY ticker"""

_RULE_SIGNALS = """
rule_log AS (
  SELECT ticker, bar_date, CASE WHEN buy_signal THEN 'BUY' ELSE 'SELL' END AS signal, close
  FROM features WHERE buy_signal OR sell_signal)
"""

BACKTEST_CTE = HISTORY_FEATURES_CTE + "," + _RULE_SIGNALS + "," + _WALK.format(
    src="rule_log", order="bar_date", date="bar_date", price="close")

RULE_BACKTEST_TRIPS = f"WITH {BACKTEST_CTE} SELECT * FROM trips"

RULE_BACKTEST_SUMMARY = f"""WITH {BACKTEST_CTE}
SELECT s.ticker, s.signals, coalesce(t.trades, 0) AS trades, coalesce(t.total_pnl, 0.0) AS total_pnl,
       coalesce(100.0 * t.wins / t.trades, 0.0) AS win_ratio_pct
FROM (SELECT ticker, count(*) AS signals FROM rule_log GROUP BY ticker) s
LEFT JOIN (SELECT ticker, count(*) AS trades, sum(pnl) AS total_pnl,
                  count(*) FILTER (WHERE pnl > 0) AS wins FROM trips GROUP BY ticker) t
  ON s.ticker = t.ticker"""

RESULT_TABLE_SCAN = "SELECT * FROM signal_log"

SIGNAL_LOG_QUALITY = f"""
SELECT ticker, count(*) AS log_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signal_log) d
                   WHERE d.ticker = s.ticker) AS copies,
       count(*) FILTER (WHERE signal NOT IN ('BUY', 'SELL')) AS other_signals,
       count(*) FILTER (WHERE {PRICE} IS NULL) AS unparsed_prices,
       count(*) FILTER (WHERE accuracy IS NULL) AS missing_accuracy,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM signal_log s GROUP BY ticker"""

RULE_THRESHOLD_SWEEP = f"""WITH {HISTORY_FEATURES_CTE},
settings AS (
  SELECT CAST(b AS DOUBLE) AS buy_below, CAST(s AS DOUBLE) AS sell_above
  FROM (VALUES (30), (35), (40)) x(b) CROSS JOIN (VALUES (60), (65), (70)) y(s)),
sig AS (
  SELECT f.ticker, f.bar_date, f.close, t.buy_below, t.sell_above,
         CASE WHEN coalesce(f.rsi < t.buy_below AND f.ema20 > f.ema50, false) THEN 'BUY' ELSE 'SELL' END AS signal
  FROM features f CROSS JOIN settings t
  WHERE coalesce(f.rsi < t.buy_below AND f.ema20 > f.ema50, false)
     OR coalesce(f.rsi > t.sell_above AND f.ema20 < f.ema50, false)),
eff AS (
  SELECT * FROM (
    SELECT *, coalesce(lag(signal) OVER w, 'SELL') AS prev FROM sig
    WINDOW w AS (PARTITION BY ticker, buy_below, sell_above ORDER BY bar_date))
  WHERE signal <> prev),
nx AS (
  SELECT *, lead(signal) OVER w AS next_signal, lead(close) OVER w AS exit_price FROM eff
  WINDOW w AS (PARTITION BY ticker, buy_below, sell_above ORDER BY bar_date)),
trips AS (SELECT buy_below, sell_above, exit_price - close AS pnl FROM nx
          WHERE signal = 'BUY' AND next_signal = 'SELL')
SELECT t.buy_below, t.sell_above,
       (SELECT count(DISTINCT ticker) FROM sig s WHERE s.buy_below = t.buy_below AND s.sell_above = t.sell_above) AS tickers,
       (SELECT count(*) FROM sig s WHERE s.buy_below = t.buy_below AND s.sell_above = t.sell_above) AS signals,
       (SELECT count(*) FROM trips p WHERE p.buy_below = t.buy_below AND p.sell_above = t.sell_above) AS trades,
       coalesce((SELECT sum(pnl) FROM trips p WHERE p.buy_below = t.buy_below AND p.sell_above = t.sell_above), 0.0) AS total_pnl,
       coalesce(100.0 * (SELECT count(*) FROM trips p WHERE p.buy_below = t.buy_below AND p.sell_above = t.sell_above AND pnl > 0)
         / nullif((SELECT count(*) FROM trips p WHERE p.buy_below = t.buy_below AND p.sell_above = t.sell_above), 0), 0.0) AS win_ratio_pct
FROM settings t"""

RUN_TRIPS_CTE = ORDERED_LOG_CTE + "," + _WALK.format(
    src="ordered", order="seq", date="run_id", price="price")

PERFORMANCE_HISTORY = f"""WITH {RUN_TRIPS_CTE},
runs AS (SELECT DISTINCT run_id FROM signal_log)
SELECT run_id, count(*) FILTER (WHERE exit_date = run_id) AS run_trades,
       coalesce(sum(pnl) FILTER (WHERE exit_date = run_id), 0.0) AS run_pnl,
       count(*) AS total_trades, coalesce(sum(pnl), 0.0) AS total_pnl,
       100.0 * count(*) FILTER (WHERE pnl > 0) / count(*) AS win_ratio_pct
FROM runs JOIN trips ON exit_date <= run_id GROUP BY run_id"""

SIGNAL_OUTCOME_REPORT = f"""WITH {HISTORY_FEATURES_CTE},
readable AS (
  SELECT ticker, log_date, signal, run_id,
         CASE WHEN CAST(accuracy AS VARCHAR) = 'nan' THEN NULL ELSE accuracy END AS accuracy
  FROM signal_log WHERE signal IN ('BUY', 'SELL')),
signals AS (
  SELECT * FROM readable QUALIFY row_number() OVER (
    PARTITION BY ticker, log_date, signal ORDER BY run_id DESC, accuracy DESC NULLS LAST) = 1),
followed AS (
  SELECT s.ticker, s.log_date, s.signal, min(f.bar_date) AS next_date
  FROM signals s LEFT JOIN features f ON f.ticker = s.ticker AND f.bar_date > s.log_date
  GROUP BY ALL),
outcomes AS (
  SELECT s.*, next_date,
         CASE WHEN s.signal = 'BUY' THEN f.buy_signal ELSE f.sell_signal END AS fired
  FROM signals s JOIN followed USING (ticker, log_date, signal)
  LEFT JOIN features f ON f.ticker = s.ticker AND f.bar_date = next_date)
SELECT ticker, signal, count(*) AS signals, count(*) FILTER (WHERE next_date IS NULL) AS pending,
       count(*) FILTER (WHERE fired) AS hits,
       count(*) FILTER (WHERE fired) / nullif(count(next_date), 0) AS hit_rate,
       avg(accuracy) FILTER (WHERE next_date IS NOT NULL) AS claimed_accuracy
FROM outcomes GROUP BY ticker, signal"""
