"""Small parameter grids as array literals, which can be exploded per row to avoid a join."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array of any length. `F.lit` would make one JVM call per element."""
    values_json = F.lit(json.dumps(list(values), default=str))
    return F.from_json(values_json, f"array<{element_type}>", {"mode": "FAILFAST"})


def rows_literal(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per mapping, for use with `inline`. Values may be columns."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )
