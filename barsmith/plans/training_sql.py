"""Reference SQL (DuckDB dialect) for training-set, decision and state jobs."""

from barsmith.plans.market_sql import CURRENT_VERSIONS_CTE, LOOKBACK_CTE
from barsmith.schemas import FEATURES

_F = ", ".join(FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)

TRAINING_CTE = LOOKBACK_CTE + f""",
complete AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS rn
  FROM features WHERE {_COMPLETE}),
ts AS (
  SELECT ticker, 'Buy' AS side, bar_date, rn, buy_signal_future AS label, {_F} FROM complete
  UNION ALL
  SELECT ticker, 'Sell' AS side, bar_date, rn, sell_signal_future AS label, {_F} FROM complete),
sized AS (SELECT *, count(*) OVER (PARTITION BY ticker, side) AS n_rows FROM ts),
eligible AS (SELECT * FROM sized WHERE n_rows >= 30),
flagged AS (
  SELECT *, min(label) OVER (PARTITION BY ticker, side) = max(label) OVER (PARTITION BY ticker, side) AS one_class
  FROM eligible),
relabelled AS (
  SELECT * EXCLUDE (label, one_class),
         CASE WHEN one_class THEN
           CASE WHEN side = 'Buy' THEN CAST(rsi < 35 AS INTEGER) ELSE CAST(rsi > 65 AS INTEGER) END
         ELSE label END AS label,
         CASE WHEN one_class THEN 'fallback' ELSE 'next_bar' END AS src
  FROM flagged),
labelled AS (
  SELECT * EXCLUDE (src),
         CASE WHEN src = 'fallback' AND min(label) OVER (PARTITION BY ticker, side) = max(label) OVER (PARTITION BY ticker, side)
              THEN 'single_class' ELSE src END AS label_source
  FROM relabelled),
split_rows AS (
  SELECT *, CASE WHEN rn > n_rows - (n_rows + 4) // 5 THEN 'test' ELSE 'train' END AS split
  FROM eligible),
rule_scored AS (
  SELECT *, CAST(CASE WHEN side = 'Buy' THEN coalesce(rsi < 40 AND ema20 > ema50, false)
                      ELSE coalesce(rsi > 60 AND ema20 < ema50, false) END AS INTEGER) AS prediction
  FROM split_rows),
rule_metrics AS (
  SELECT ticker, side, split, count(*) AS n_rows,
    round_even(coalesce(count(*) FILTER (WHERE label = prediction) / nullif(count(*), 0), 0.0), 4) AS accuracy,
    round_even(coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1)
      / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0.0), 4) AS precision,
    round_even(coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1)
      / nullif(count(*) FILTER (WHERE label = 1), 0), 0.0), 4) AS recall,
    round_even(coalesce(2.0 * count(*) FILTER (WHERE label = 1 AND prediction = 1)
      / nullif(2 * count(*) FILTER (WHERE label = 1 AND prediction = 1)
               + count(*) FILTER (WHERE label = 0 AND prediction = 1)
               + count(*) FILTER (WHERE label = 1 AND prediction = 0), 0), 0.0), 4) AS f1
  FROM rule_scored GROUP BY ticker, side, split),
lookback_latest AS (
  SELECT ticker, bar_date AS date, close FROM features
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) = 1),
rule_pred AS (
  SELECT l.ticker, l.side, l.prediction, coalesce(m.accuracy, 0.0) AS accuracy
  FROM (SELECT ticker, side, prediction FROM rule_scored
        QUALIFY row_number() OVER (PARTITION BY ticker, side ORDER BY rn DESC) = 1) l
  LEFT JOIN rule_metrics m ON m.ticker = l.ticker AND m.side = l.side AND m.split = 'test'),
decisions AS (
  SELECT d.ticker, d.date, d.close,
         coalesce(b.prediction, 0) AS buy_prediction, coalesce(b.accuracy, 0.0) AS buy_accuracy,
         coalesce(s.prediction, 0) AS sell_prediction, coalesce(s.accuracy, 0.0) AS sell_accuracy
  FROM lookback_latest d
  LEFT JOIN rule_pred b ON b.ticker = d.ticker AND b.side = 'Buy'
  LEFT JOIN rule_pred s ON s.ticker = d.ticker AND s.side = 'Sell'),
signals AS (
  SELECT date, ticker, CASE WHEN buy_prediction = 1 THEN 'BUY' ELSE 'SELL' END AS signal, close,
         CASE WHEN buy_prediction = 1 THEN buy_accuracy ELSE sell_accuracy END AS accuracy
  FROM decisions WHERE buy_prediction = 1 OR sell_prediction = 1),
alerts AS (
  SELECT date, ticker,
         CASE WHEN buy_prediction = 1 AND buy_accuracy > 0.5 THEN 'Buy' ELSE 'Sell' END AS side, close,
         CASE WHEN buy_prediction = 1 AND buy_accuracy > 0.5 THEN buy_accuracy ELSE sell_accuracy END AS accuracy
  FROM decisions
  WHERE (buy_prediction = 1 AND buy_accuracy > 0.5) OR (sell_prediction = 1 AND sell_accuracy > 0.5))
"""

TRAINING_SET = f"WITH {TRAINING_CTE} SELECT ticker, side, bar_date, rn, label, {_F} FROM ts"

MIN_ROWS_GATE = f"""WITH {TRAINING_CTE}
SELECT t.ticker, s.side, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) >= 30 AS eligible
FROM (SELECT DISTINCT ticker FROM features) t
CROSS JOIN (VALUES ('Buy'), ('Sell')) s(side)
LEFT JOIN (SELECT ticker, side, count(*) AS n FROM ts GROUP BY 1, 2) c
  ON c.ticker = t.ticker AND c.side = s.side"""

CLASS_DIVERSITY = f"""WITH {TRAINING_CTE}
SELECT ticker, side, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 AS two_classes,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate
FROM eligible GROUP BY ticker, side"""

FALLBACK_LABELS = f"""WITH {TRAINING_CTE}
SELECT ticker, side, bar_date, label, label_source FROM labelled"""

HOLDOUT_SPLIT = f"WITH {TRAINING_CTE} SELECT ticker, side, bar_date, rn, split FROM split_rows"

CLASS_WEIGHT = f"""WITH {TRAINING_CTE}
SELECT ticker, side, count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) AS positives,
       CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE)
         / greatest(1, count(*) FILTER (WHERE label = 1)) AS class_weight
FROM labelled WHERE label_source <> 'single_class' GROUP BY ticker, side"""

CV_FOLDS = f"""WITH {TRAINING_CTE},
folds AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS fold),
roles AS (
  SELECT e.ticker, e.side, f.fold, e.bar_date, e.rn,
         CASE WHEN e.rn <= e.n_rows - (5 - f.fold + 1) * (e.n_rows // 6) THEN 'train'
              WHEN e.rn <= e.n_rows - (5 - f.fold) * (e.n_rows // 6) THEN 'validation' END AS role
  FROM eligible e CROSS JOIN folds f)
SELECT * FROM roles WHERE role IS NOT NULL"""

CLASSIFICATION_METRICS = f"WITH {TRAINING_CTE} SELECT * FROM rule_metrics"

DECISION_ROWS = f"WITH {TRAINING_CTE} SELECT * FROM decisions"

TRADE_SIGNAL = f"WITH {TRAINING_CTE} SELECT * FROM signals"

ALERT_SELECTION = f"WITH {TRAINING_CTE} SELECT * FROM alerts"

ALERT_TEXT = f"""WITH {TRAINING_CTE}
SELECT ticker, side,
  ticker || chr(10) || 'Close: ' || CAST(close AS VARCHAR) || chr(10) || 'Tomorrow ' || side
  || ': 1 (Test Accuracy: ' || printf('%.2f', accuracy) || ')' AS message
FROM alerts"""

MODEL_METRICS_LOG = f"""WITH {TRAINING_CTE}
SELECT d.date, d.ticker, s.side AS model,
  coalesce(tr.accuracy, 0.0) AS train_accuracy, coalesce(tr.precision, 0.0) AS train_precision,
  coalesce(tr.recall, 0.0) AS train_recall, coalesce(tr.f1, 0.0) AS train_f1,
  coalesce(te.accuracy, 0.0) AS test_accuracy, coalesce(te.precision, 0.0) AS test_precision,
  coalesce(te.recall, 0.0) AS test_recall, coalesce(te.f1, 0.0) AS test_f1
FROM lookback_latest d CROSS JOIN (VALUES ('Buy'), ('Sell')) s(side)
LEFT JOIN rule_metrics tr ON tr.ticker = d.ticker AND tr.side = s.side AND tr.split = 'train'
LEFT JOIN rule_metrics te ON te.ticker = d.ticker AND te.side = s.side AND te.split = 'test'"""

def _history_versions() -> str:
    """The full-history version CTEs under their own names (h_*)."""
    text = CURRENT_VERSIONS_CTE
    for old, new in [("raw_bars AS (", "h_raw AS ("), ("FROM raw_bars)", "FROM h_raw)"),
                     ("versions AS (", "h_versions AS ("), ("FROM versions WHERE", "FROM h_versions WHERE"),
                     ("current_bars AS (", "h_current AS ("), ("FROM current_bars", "FROM h_current"),
                     ("clean AS (", "h_clean AS (")]:
        text = text.replace(old, new)
    return text


GATE_CTE = _history_versions() + """,
latest AS (
  SELECT ticker, bar_date, close FROM h_clean
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) = 1),
gate AS (
  SELECT l.ticker, l.bar_date, l.close, s.last_close
  FROM latest l LEFT JOIN last_state s ON s.ticker = l.ticker
  WHERE l.ticker IN (SELECT ticker FROM watchlist WHERE active)
    AND (s.last_close IS NULL OR s.last_close <> l.close))
"""

CHANGE_GATE = f"WITH {GATE_CTE} SELECT * FROM gate"

LAST_CLOSE_STATE = f"""WITH {GATE_CTE}
SELECT coalesce(g.ticker, s.ticker) AS ticker,
       CASE WHEN g.ticker IS NOT NULL THEN g.close ELSE s.last_close END AS last_close,
       CASE WHEN g.ticker IS NOT NULL THEN (SELECT coalesce(max(run_id), 0) + 1 FROM last_state)
            ELSE s.run_id END AS run_id
FROM gate g FULL OUTER JOIN last_state s ON s.ticker = g.ticker"""

RUN_TICKER_STATUS = f"""WITH {TRAINING_CTE}, {GATE_CTE}
SELECT w.ticker,
       CASE WHEN l.ticker IS NULL THEN 'no_bars' WHEN g.ticker IS NULL THEN 'unchanged'
            ELSE 'processed' END AS status,
       l.close,
       CASE WHEN g.ticker IS NOT NULL THEN sg.signal END AS signal,
       CASE WHEN g.ticker IS NOT NULL THEN a.side END AS alert_side
FROM (SELECT ticker FROM watchlist WHERE active) w
LEFT JOIN latest l ON l.ticker = w.ticker
LEFT JOIN gate g ON g.ticker = w.ticker
LEFT JOIN signals sg ON sg.ticker = w.ticker
LEFT JOIN alerts a ON a.ticker = w.ticker"""
