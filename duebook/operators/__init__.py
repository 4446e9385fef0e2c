"""Transformations from DataFrames to DataFrames.

Any loan, borrower or date may hold a large share of the rows. Operators therefore aggregate
before they shuffle, and open a window or gather a list only over groups that an earlier
aggregation has bounded, such as one row per snapshot of a loan.

Most are lazy. Those that need a result twice, or must measure it first, run jobs when they are
called and keep the result in the shared folder.
"""
