"""The default scorecard, used when no scorecard table is given."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagloom.sources import schemas

# Points per tag family, ordered by level (001, 002, ...). Any other tag scores 0.
DEFAULT_POINTS = {
    "A11U001": (5, 5),
    "A11U002": (10, 9, 8),
    "A11U003": (10, 9, 8),
    "A11U004": (1, 2, 4, 6, 8, 10, 12),
    "A11U005": (10, 9, 8),
    "A11U006": (6, 8, 10),
    "A11U007": (10, 8, 6, 4, 2),
    "A11U008": (10, 8, 6, 4, 2),
    "A10U009": (10, 10),
    "A11U010": (10, 9, 8),
    "A11U011": (10, 9, 8),
}
DEFAULT_FAMILIES = tuple(DEFAULT_POINTS)


def default_scorecard(spark: SparkSession) -> DataFrame:
    """Return the default scorecard as a DataFrame of ``tagid`` and ``points``."""
    rules = [
        {"tagid": f"{family}_{level:03d}", "points": points}
        for family, points_by_level in DEFAULT_POINTS.items()
        for level, points in enumerate(points_by_level, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rules), schemas.to_ddl(schemas.SCORECARD)
    )
