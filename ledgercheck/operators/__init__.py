"""Ledger checks as transformations that take DataFrames and explicit dates and return a DataFrame."""
