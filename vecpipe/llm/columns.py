"""Names of helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``frame`` has it."""
    taken, found = {column.lower() for column in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
