"""tripline: taxi and for-hire trip data work on Apache Spark.

The library ingests monthly trip files into a month-partitioned lake, lays
them out as external, managed, day-partitioned and clustered tables, and
answers questions about trip volumes, durations, distances, tips, dispatch
bases and zones.  Every transform is a lazy DataFrame plan; only sinks,
pipelines and jobs run actions.
"""

__version__ = "0.1.0"
