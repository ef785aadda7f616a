"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgercheck.plans import (
    accounts,
    daily_run,
    estimates,
    ledger,
    loading,
    monitors,
    orders,
    quality,
    receipts,
    reports,
    returns,
    streams,
    sync,
    watch_list,
)

_MODULES = (
    monitors,
    daily_run,
    watch_list,
    orders,
    accounts,
    receipts,
    returns,
    reports,
    ledger,
    loading,
    quality,
    sync,
    estimates,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
