"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )
