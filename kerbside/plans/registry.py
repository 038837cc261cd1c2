"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.plans import (
    dashboards,
    forecasts,
    history,
    ingestion,
    live,
    maps,
    network,
    tables,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingestion,
        tables,
        dashboards,
        maps,
        live,
        history,
        network,
        forecasts,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
