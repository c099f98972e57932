"""Parse raw configuration values into settings objects."""

from collections.abc import Mapping
from dataclasses import fields, replace

from doselens.learning.experiment import require_known
from doselens.learning.search import SEARCHES, Search
from doselens.learning.settings import CLASSIFIERS, Boosting, Forest


def parse_settings(raw_settings: Mapping[str, object]) -> dict[str, object]:
    """Convert structured settings to objects and pass the rest through. A TOML table overrides only the keys it sets."""
    converters = {
        "search": _search,
        "models": _parse_models,
        "forest": lambda overrides: _apply_overrides(Forest(), overrides),
        "booster": lambda overrides: _apply_overrides(Boosting(), overrides),
        "attribution_model": lambda overrides: _apply_overrides(Boosting(), overrides),
        "run_date": str,
    }
    return {
        name: converters[name](value) if name in converters else value
        for name, value in raw_settings.items()
    }


def _search(value: str | Mapping) -> Search | None:
    if not isinstance(value, str):
        return _apply_overrides(Search(), value)
    require_known("search", [value], SEARCHES)
    return SEARCHES[value]


def _parse_models(tables: Mapping[str, Mapping]) -> dict:
    require_known("classifier", tables, CLASSIFIERS)
    return {
        name: _apply_overrides(CLASSIFIERS[name], overrides)
        for name, overrides in tables.items()
    }


def _apply_overrides(defaults, overrides: Mapping):
    require_known("setting", overrides, [field.name for field in fields(defaults)])
    return replace(defaults, **overrides)
