"""barsmith: market time-series analytics on Spark.

From tables or streams of price bars and trade prints for any number of
tickers, barsmith derives technical indicators, rule-based buy and sell
signals, per-ticker boosted-tree models on time-ordered splits, round-trip
profit reports and the stored outputs of a daily signal run.  Every step is a
DataFrame transformation; tickers are the partition key, so the work spreads
over the cluster instead of looping over symbols.
"""

from barsmith.schemas import FEATURES

__all__ = ["FEATURES"]
__version__ = "0.1.0"
