"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattline.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written once to the shared folder and read back: no lost executor makes it be computed again, and its
    size is known to the planner, which sends small tables to all executors and shuffles the others."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
