"""File-extension to language labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.', or the whole path when it has none."""
    return F.lower(F.substring_index(path, ".", -1))


def override_map(overrides: dict[str, str]) -> Column:
    """A literal map from lower-cased extension to label."""
    lowered: dict[str, str] = {}
    for k, v in overrides.items():
        lowered[k.lower()] = v
    if not lowered:
        return F.create_map().cast("map<string,string>")
    args = []
    for k, v in lowered.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)
