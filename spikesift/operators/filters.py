"""Row filters on readings and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_detectors(readings: DataFrame, ids=None, id_range=None, key: str = "detector_id") -> DataFrame:
    """Rows of the listed detectors or of an inclusive id range (either may be absent; both absent: all).

    Both tests are plain comparisons on the key, so they reach the Parquet scan as pushed filters.
    """
    cond = None
    if ids is not None:
        cond = F.col(key).isin(list(ids))
    if id_range is not None:
        lo, hi = id_range
        r = F.col(key).between(lo, hi)
        cond = r if cond is None else (cond | r)
    return readings if cond is None else readings.where(cond)
