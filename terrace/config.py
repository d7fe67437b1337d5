"""Fact table configuration for the medallion jobs, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

from terrace.operators.expectations import TRIP_EXPECTATIONS, Expectation
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIPS, Fact


@dataclass(frozen=True)
class Config:
    """A table's column roles and data quality rules. The defaults describe taxi trips.

    ``keys`` is the business key. ``order`` lists the columns that sort a record's versions, arrival time first.
    """

    fact: Fact = TRIPS
    expectations: tuple[Expectation, ...] = TRIP_EXPECTATIONS
    keys: tuple[str, ...] = TRIP_KEY
    order: tuple[str, ...] = ARRIVAL_ORDER


def load_config(path: str) -> Config:
    """Load ``keys``, ``order``, ``[fact]`` and ``[[expectations]]`` from a TOML file. All are optional."""
    entries = _lists_to_tuples(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    try:
        if "fact" in entries:
            entries["fact"] = Fact(**_lists_to_tuples(entries["fact"]))
        if "expectations" in entries:
            entries["expectations"] = tuple(
                Expectation(**rule) for rule in entries["expectations"]
            )
        return Config(**entries)
    except TypeError as error:
        raise ValueError(
            f"{path} has an unknown or a missing entry: {error}"
        ) from error


def _lists_to_tuples(entries: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entries.items()
    }
