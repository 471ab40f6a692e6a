"""Operators that turn a crawled text corpus into training data.

Each module holds one operator: a function from DataFrames to a DataFrame with its own
parameters.  :mod:`ledgerstar.llm.jobs` applies them, with production parameters, to whole
stored tables.
"""
