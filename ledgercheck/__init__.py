"""Spark jobs that reconcile a billing ledger with a warehouse system."""

__version__ = "0.1.0"
