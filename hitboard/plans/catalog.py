"""Discover plans by name and parse their parameters from strings."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from hitboard.plans import (
    audience,
    breakdowns,
    estimates,
    health,
    ingest,
    models,
    reports,
    site,
    streams,
    trends,
    visits,
)
from hitboard.settings import SettingsError

Plan = Callable[..., DataFrame]

MODULES = (
    reports,
    ingest,
    streams,
    trends,
    breakdowns,
    health,
    site,
    audience,
    visits,
    estimates,
    models,
)

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_summary(plan: Plan) -> str:
    """Return the first line of a plan's docstring."""
    return inspect.getdoc(plan).partition("\n")[0]


def get_plan_parameters(plan: Plan) -> dict[str, object]:
    """Return a plan's keyword-only parameters with their defaults."""
    return dict(plan.__kwdefaults__ or {})


def parse_parameters(plan: Plan, assignments: Iterable[str]) -> dict[str, object]:
    """Keyword arguments from texts such as ``n=7``, ``drop=404,410`` or ``max_pause=45m``."""
    defaults, kwargs = get_plan_parameters(plan), {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in defaults:
            raise SettingsError(
                f"cannot set {assignment!r}; the parameters of {plan.__name__} are {list(defaults)}"
            )
        try:
            kwargs[name] = _parse_as_default_type(defaults[name], raw_value)
        except (KeyError, ValueError) as error:
            raise SettingsError(
                f"cannot read {raw_value!r} as a value of {name!r}"
            ) from error
    return kwargs


def _parse_as_default_type(default: object, raw_value: str) -> object:
    match default:
        case int() | float():
            return type(default)(raw_value)
        case dt.date():
            return type(default).fromisoformat(raw_value)
        case dt.timedelta():
            return dt.timedelta(**{_TIME_UNITS[raw_value[-1:]]: float(raw_value[:-1])})
        case tuple():
            return tuple(
                int(item) if item.isdigit() else item
                for item in raw_value.split(",")
                if item
            )
        case _:
            return raw_value
