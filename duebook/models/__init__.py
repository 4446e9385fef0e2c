"""Statistical models of delinquency.

Spark aggregates the portfolio into statistics whose size is independent of the number of loans,
such as counts per bucket or per combination of binned features. Models are fitted to those
aggregates and loans are scored with column expressions, so row-level data stays on the executors.
"""
