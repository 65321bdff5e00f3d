"""Jobs compared with the SQL that states their result, on the smallest tables and odd rows."""

import pytest

from barsmith.plans import daily, intraday, intraday_sql, jobs_sql, market, market_sql, run, trading
from barsmith.plans import trading_sql, training, training_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (market.bar_scan, market_sql.BAR_SCAN), (market.bar_clean, market_sql.BAR_CLEAN),
    (market.bar_quarantine, market_sql.BAR_QUARANTINE),
    (market.bar_quality_report, market_sql.BAR_QUALITY_REPORT),
    (market.empty_tickers, market_sql.EMPTY_TICKERS), (market.latest_bar, market_sql.LATEST_BAR),
    (market.ticker_coverage, market_sql.TICKER_COVERAGE),
    (market.rsi, market_sql.RSI), (market.ema, market_sql.EMA), (market.macd, market_sql.MACD),
    (market.stochastic, market_sql.STOCHASTIC), (market.roc, market_sql.ROC),
    (market.williams_r, market_sql.WILLIAMS_R), (market.true_range, market_sql.TRUE_RANGE),
    (market.atr, market_sql.ATR), (market.directional_index, market_sql.DIRECTIONAL_INDEX),
    (market.adx, market_sql.ADX), (market.bollinger, market_sql.BOLLINGER),
    (market.obv, market_sql.OBV), (market.cmf, market_sql.CMF), (market.returns, market_sql.RETURNS),
    (market.volatility_10d, market_sql.VOLATILITY_10D),
    (market.zscore_close, market_sql.ZSCORE_CLOSE), (market.rule_signals, market_sql.RULE_SIGNALS),
    (market.next_bar_labels, market_sql.NEXT_BAR_LABELS),
    (market.feature_table, market_sql.FEATURE_TABLE),
    (market.latest_features, market_sql.LATEST_FEATURES),
    (market.signal_days, market_sql.SIGNAL_DAYS), (market.signal_breadth, market_sql.SIGNAL_BREADTH),
    (intraday.tick_clean, intraday_sql.TICK_CLEAN),
    (intraday.hourly_bars_from_ticks, intraday_sql.HOURLY_BARS_FROM_TICKS),
    (intraday.intraday_feature_table, intraday_sql.INTRADAY_FEATURE_TABLE),
    (intraday.intraday_rule_signals, intraday_sql.INTRADAY_RULE_SIGNALS),
    (training.training_set, training_sql.TRAINING_SET),
    (training.min_rows_gate, training_sql.MIN_ROWS_GATE),
    (training.class_diversity, training_sql.CLASS_DIVERSITY),
    (training.fallback_labels, training_sql.FALLBACK_LABELS),
    (training.holdout_split, training_sql.HOLDOUT_SPLIT),
    (training.class_weight, training_sql.CLASS_WEIGHT), (training.cv_folds, training_sql.CV_FOLDS),
    (training.classification_metrics, training_sql.CLASSIFICATION_METRICS),
    (daily.decision_rows, training_sql.DECISION_ROWS), (daily.trade_signal, training_sql.TRADE_SIGNAL),
    (daily.alert_selection, training_sql.ALERT_SELECTION), (daily.alert_text, training_sql.ALERT_TEXT),
    (daily.model_metrics_log, training_sql.MODEL_METRICS_LOG),
    (daily.change_gate, training_sql.CHANGE_GATE),
    (daily.last_close_state, training_sql.LAST_CLOSE_STATE),
    (daily.run_ticker_status, training_sql.RUN_TICKER_STATUS),
    (trading.price_from_text, trading_sql.PRICE_FROM_TEXT),
    (trading.ordered_signal_log, trading_sql.ORDERED_SIGNAL_LOG),
    (trading.round_trips, trading_sql.ROUND_TRIPS), (trading.pnl_summary, trading_sql.PNL_SUMMARY),
    (trading.win_ratio, trading_sql.WIN_RATIO), (trading.open_positions, trading_sql.OPEN_POSITIONS),
    (trading.ticker_pnl, trading_sql.TICKER_PNL),
    (trading.rule_backtest_trips, trading_sql.RULE_BACKTEST_TRIPS),
    (trading.rule_backtest_summary, trading_sql.RULE_BACKTEST_SUMMARY),
    (trading.result_table_scan, trading_sql.RESULT_TABLE_SCAN),
    (trading.signal_log_quality, trading_sql.SIGNAL_LOG_QUALITY),
    (trading.rule_threshold_sweep, trading_sql.RULE_THRESHOLD_SWEEP),
    (trading.signal_outcome_report, trading_sql.SIGNAL_OUTCOME_REPORT),
    (run.performance_history, trading_sql.PERFORMANCE_HISTORY),
    (run.adjusted_bar_build, jobs_sql.ADJUSTED_BAR_BUILD),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), duck(root, sql))
