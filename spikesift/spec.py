"""Names of the columns that make up a series, and how its rows are ordered."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600 * 1_000_000


@dataclass(frozen=True)
class SeriesSpec:
    """Describes a keyed (or unkeyed) series inside a DataFrame.

    key:       series key columns; empty for a single unkeyed series.
    time:      the reading's start time (TIMESTAMP_NTZ).
    value:     the measured value.
    tiebreak:  columns that order rows sharing a start time, before the value.
    bucket_us: width of the time buckets that split every series for windowed
               work, however long the whole history is.
    bucket_rows: the most rows a bucket should hold; a bucket with more is cut
               into equal time slices, so a burst or a hot key never lands in
               one task. None keeps fixed-width buckets only.
    """

    key: tuple[str, ...] = ("detector_id",)
    time: str = "starttime"
    value: str = "count"
    tiebreak: tuple[str, ...] = ("loaded_at",)
    bucket_us: int = 6 * HOUR_US
    bucket_rows: int | None = 2_000_000

    def order(self) -> list[Column]:
        """Row order within a series: time, tie-break columns, then value with NULL first."""
        return (
            [F.col(self.time).asc()]
            + [F.col(c).asc() for c in self.tiebreak]
            + [F.col(self.value).asc_nulls_first()]
        )

    def with_(self, **changes) -> "SeriesSpec":
        return replace(self, **changes)


# Road-traffic readings: one count per detector and start time, imported in batches.
TRAFFIC = SeriesSpec()
# A single unkeyed extract of one series.
EXTRACT = SeriesSpec(key=(), tiebreak=())
# Points of the point store, keyed by the detector tag text.
POINTS = SeriesSpec(time="time", tiebreak=())
