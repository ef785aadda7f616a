"""Structured Streaming versions of the checks.

Ledger rows can arrive weeks late and must not be dropped, so these streams use no watermarks.
Each micro-batch looks up history only for its own keys and writes only its changes.
"""
