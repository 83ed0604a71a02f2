"""Batch jobs.  Each public job takes ``(spark, folder)``, reads the named tables in ``folder`` and
returns its result as a DataFrame; the pure transforms behind them take DataFrames."""
