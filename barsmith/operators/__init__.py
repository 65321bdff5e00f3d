"""DataFrame-to-DataFrame operators over bars, ticks, features, models and trades."""
