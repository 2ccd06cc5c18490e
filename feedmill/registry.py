"""Every query by name. A query takes a session and a folder of input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from feedmill.plans.indicators import queries as indicators
from feedmill.plans.metrics import queries as metrics
from feedmill.plans.places import queries as places
from feedmill.plans.reviews import queries as reviews
from feedmill.plans.sales import queries as sales
from feedmill.streaming import queries as streams


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """The public functions that the modules themselves define, in the order of definition."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = collect_public_functions(places, metrics, reviews, indicators, sales, streams)
