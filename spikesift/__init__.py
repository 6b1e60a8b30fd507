"""spikesift: find sudden changes in large collections of sensor time series with Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
relational operators (windows, joins, aggregates), so each detector of a sensor
network is processed in parallel and Catalyst plans the whole job.
"""

from spikesift.spec import SeriesSpec, TRAFFIC, EXTRACT, POINTS

__all__ = ["SeriesSpec", "TRAFFIC", "EXTRACT", "POINTS"]
