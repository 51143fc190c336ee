"""Names for columns that an operator adds to its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """The name, followed by as many underscores as make it differ from every column of the rows."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
