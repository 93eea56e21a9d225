"""Registry of predefined queries, keyed by name, for the ``report`` command."""

from __future__ import annotations

import inspect

from tillhouse.queries import (
    buyers,
    cleaning,
    deliveries,
    estimates,
    lookups,
    quality,
    sales,
    serving,
)

QUERIES = {
    name: function
    for module in (
        buyers,
        cleaning,
        deliveries,
        estimates,
        lookups,
        quality,
        sales,
        serving,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
