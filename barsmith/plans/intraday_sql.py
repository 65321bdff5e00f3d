"""Reference SQL (DuckDB dialect) for the intraday jobs."""

from barsmith.plans.market_sql import FEATURE_COLUMNS_SQL, _INDICATORS_FROM

TICKS_CTE = """
clean_ticks AS (
  SELECT DISTINCT trade_id, ticker, ts, price, size, venue, received_at
  FROM price_ticks
  WHERE price > 0 AND size > 0 AND NOT (lower(CAST(price AS VARCHAR)) LIKE '%nan')),
hourly AS (
  SELECT ticker, date_trunc('hour', ts) AS bar_start,
         arg_min(price, struct_pack(t := ts, i := trade_id)) AS open,
         max(price) AS high, min(price) AS low,
         arg_max(price, struct_pack(t := ts, i := trade_id)) AS close,
         CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
  FROM clean_ticks GROUP BY ticker, date_trunc('hour', ts))
"""

TICK_CLEAN = f"WITH {TICKS_CTE} SELECT * FROM clean_ticks"

HOURLY_BARS_FROM_TICKS = f"WITH {TICKS_CTE} SELECT * FROM hourly"

INTRADAY_CTE = TICKS_CTE + "," + _INDICATORS_FROM.replace("FROM clean\n", "FROM hourly\n") \
    .replace("bar_date", "bar_start")

_NO_LABELS = FEATURE_COLUMNS_SQL.replace(",\n  buy_signal_future, sell_signal_future", "")

INTRADAY_FEATURE_TABLE = f"""WITH {INTRADAY_CTE}
SELECT ticker, bar_start, {_NO_LABELS} FROM features"""

INTRADAY_RULE_SIGNALS = f"""WITH {INTRADAY_CTE}
SELECT ticker, bar_start, CASE WHEN buy_signal THEN 'BUY' ELSE 'SELL' END AS signal, close, rsi
FROM features WHERE buy_signal OR sell_signal"""
