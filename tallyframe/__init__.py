"""Spark jobs that turn statement documents into a ledger warehouse.

The package rebuilds expense and income transactions from the positioned words
of statement documents, merges them into raw tables keyed by
(txn_date, category, envelope, amount), models them as a star schema with
payee, category and envelope dimensions, publishes daily and monthly marts and
checks every layer with a data-quality suite.

Every job is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan. I/O lives in :mod:`tallyframe.sources` and
:mod:`tallyframe.sources.warehouse`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
