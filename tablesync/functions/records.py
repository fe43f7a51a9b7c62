"""Serialising rows as JSON objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_to_json(columns: Sequence[str | Column]) -> Column:
    """JSON text of one object with the given columns as keys, in order.

    Nulls are written as explicit JSON ``null``; Spark's default would omit them.
    Integers stay exact at any magnitude, since ``to_json`` writes longs as digits.
    """
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
