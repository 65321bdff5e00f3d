"""Named jobs over a folder of market tables.

Each function takes a session and the folder holding the input tables
(``price_bars``, ``price_ticks``, ``watchlist``, ``last_state``,
``signal_log``) and returns a DataFrame; jobs that store tables write them
under the session's warehouse folder (see :mod:`barsmith.session`).
"""
