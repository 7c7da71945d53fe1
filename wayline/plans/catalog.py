"""Registry of named analyses for the CLI, built from the public functions of the plan modules."""

from __future__ import annotations

import inspect

from wayline.plans import (
    airports,
    delay_models,
    deliveries,
    features,
    fires,
    flights,
    pickups,
    scores,
    streams,
)

PLANS = {
    name: plan
    for module in (
        deliveries,
        flights,
        delay_models,
        scores,
        airports,
        pickups,
        fires,
        features,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
