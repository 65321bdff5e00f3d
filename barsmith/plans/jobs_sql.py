"""Reference SQL (DuckDB dialect) for the jobs that store tables."""

from barsmith.plans.intraday_sql import TICKS_CTE
from barsmith.plans.market_sql import (
    CLEAN_BARS,
    CURRENT_VERSIONS_CTE,
    FEATURE_COLUMNS_SQL,
    HISTORY_FEATURES_CTE,
)
from barsmith.plans.training_sql import TRAINING_CTE

BAR_INGEST = CLEAN_BARS
BAR_UPSERT = CLEAN_BARS

FEATURE_BUILD = f"WITH {HISTORY_FEATURES_CTE} SELECT ticker, bar_date, {FEATURE_COLUMNS_SQL} FROM features"

TICK_BAR_STREAM = f"""WITH {TICKS_CTE}
SELECT ticker, CAST(ts AS DATE) AS bar_date,
       arg_min(price, struct_pack(t := ts, i := trade_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, struct_pack(t := ts, i := trade_id)) AS close,
       CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM clean_ticks GROUP BY ticker, CAST(ts AS DATE)"""

_NEXT_RUN = "(SELECT max(run_id) + 1 FROM signal_log)"

APPEND_LOG = f"""WITH {TRAINING_CTE}
SELECT * FROM signal_log WHERE run_id <> {_NEXT_RUN}
UNION ALL
SELECT {_NEXT_RUN} AS run_id, date AS log_date, ticker, signal, CAST(close AS VARCHAR) AS close_text,
       accuracy
FROM signals"""

ALERT_OUTBOX = f"""WITH {TRAINING_CTE}
SELECT {_NEXT_RUN} AS run_id, ticker, side,
  ticker || chr(10) || 'Close: ' || CAST(close AS VARCHAR) || chr(10) || 'Tomorrow ' || side
  || ': 1 (Test Accuracy: ' || printf('%.2f', accuracy) || ')' AS message
FROM alerts"""

FIT_STATUS = f"""WITH {TRAINING_CTE},
gate AS (
  SELECT t.ticker, s.side, coalesce(c.n, 0) AS n_rows
  FROM (SELECT DISTINCT ticker FROM features) t
  CROSS JOIN (VALUES ('Buy'), ('Sell')) s(side)
  LEFT JOIN (SELECT ticker, side, count(*) AS n FROM ts GROUP BY 1, 2) c
    ON c.ticker = t.ticker AND c.side = s.side),
src AS (SELECT ticker, side, max(label_source) AS src FROM labelled GROUP BY 1, 2)
SELECT g.ticker, g.side, g.n_rows,
       CASE WHEN g.n_rows < 30 THEN 'too_few_rows' WHEN s.src = 'single_class' THEN 'single_class'
            WHEN s.src = 'fallback' THEN 'fallback' ELSE 'ready' END AS status
FROM gate g LEFT JOIN src s ON s.ticker = g.ticker AND s.side = g.side"""

ADJUSTED_BAR_BUILD = f"""WITH {CURRENT_VERSIONS_CTE},
notices AS (
  SELECT ticker, ex_date, action, received_at,
         CASE WHEN CAST(value AS VARCHAR) = 'nan' THEN NULL ELSE value END AS value
  FROM corporate_actions WHERE action IN ('split', 'dividend')),
actions AS (
  SELECT * FROM notices QUALIFY row_number() OVER (
    PARTITION BY ticker, ex_date, action ORDER BY received_at DESC, value DESC NULLS LAST) = 1),
priced AS (
  SELECT a.ticker, a.ex_date, a.action, any_value(a.value) AS value,
         arg_max(c.close, c.bar_date) FILTER (WHERE c.bar_date < a.ex_date) AS before,
         max(c.bar_date) AS last_date
  FROM actions a JOIN clean c ON c.ticker = a.ticker GROUP BY a.ticker, a.ex_date, a.action),
factors AS (
  SELECT ticker, ex_date,
         CASE WHEN action = 'split' THEN 1 / value ELSE 1 - value / before END AS factor
  FROM priced
  WHERE value > 0 AND value < 'inf'::DOUBLE AND ex_date <= last_date
    AND (action = 'split' OR value < before)),
adjusted AS (
  SELECT c.ticker, c.bar_date, coalesce(product(f.factor), 1.0) AS adj_factor,
         any_value(c.open) AS open, any_value(c.high) AS high, any_value(c.low) AS low,
         any_value(c.close) AS close, any_value(c.volume) AS volume
  FROM clean c LEFT JOIN factors f ON f.ticker = c.ticker AND f.ex_date > c.bar_date
  GROUP BY c.ticker, c.bar_date)
SELECT ticker, bar_date, adj_factor, open * adj_factor AS adj_open, high * adj_factor AS adj_high,
       low * adj_factor AS adj_low, close * adj_factor AS adj_close, volume,
       close * adj_factor / nullif(lag(close * adj_factor) OVER w, 0) - 1 AS return_1d,
       close * adj_factor / nullif(lag(close * adj_factor, 5) OVER w, 0) - 1 AS return_5d
FROM adjusted WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)"""
