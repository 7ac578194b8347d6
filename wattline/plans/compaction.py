"""Merging the small files of a table that is partitioned by date.

Half-hourly ingests leave many small files per date, and views spend their time opening them. ``compact`` rewrites each date
that has more files than its size needs, and changes no row:

1. list the table's files with their sizes and rows, which reads no column;
2. write the rows of the files to replace, merged, beside the table;
3. store the list of files to move: the old ones out of the table, the merged ones in;
4. move them, date by date.

A run that is stopped before step 3 has not touched the table. One that is stopped later is finished by the next run, which
goes through the stored list again and moves what isn't in its place yet. Files that were added meanwhile are not on the list
and stay. Nothing is deleted: replaced files lie under ``<table>_compaction/<run>/old`` until somebody clears that folder.
While a date is moved, for some milliseconds, a reader that starts then may miss rows of it. One run at a time may work on a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources import storage
from wattline.sources.tables import TELEMETRY_SCHEMA

#: Size that a merged file should have.
TARGET_BYTES = 128 << 20


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """file (its path within the table), date, bytes and rows of each data file."""
    rows = storage.read_telemetry_table(spark, table)
    named = rows.select("date", F.substring_index("_metadata.file_path", "/", -2).alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return named.groupBy("date", "file", "bytes").agg(F.count("*").alias("rows"))


def merge_plan(files: DataFrame, target_bytes: int) -> DataFrame:
    """The files to replace, with the number of files that their date needs (parts) and the number of the first (start).

    A date stays as it is when it has no more files than its size needs, or only files merged for the same target:
    merged files can turn out smaller than the sum of the old ones.
    """
    merged = F.col("file").contains(f"/merged-{target_bytes}-")
    dates = files.groupBy("date").agg(F.count("*").alias("held"), F.greatest(F.lit(1), F.ceil(F.sum("bytes") / target_bytes)).alias("parts"), F.every(merged).alias("done"))
    dates = dates.where("held > parts and not done")
    dates = dates.withColumn("start", F.sum("parts").over(Window.orderBy("date")) - F.col("parts"))  # one row per date
    return files.alias("f").join(dates.alias("d"), F.col("f.date").eqNullSafe(F.col("d.date"))).select("f.date", "file", "parts", "start")


def write_merged(spark: SparkSession, table: str, plan: DataFrame, path: str) -> None:
    """Write the rows of the planned files under ``path``, each date in as many files of like size as it needs."""
    dates = [row.date for row in plan.select("date").distinct().collect()]
    parts = plan.select("date", "start", "parts").distinct().agg(F.sum("parts")).first()[0]
    rows = storage.read_telemetry_table(spark, table).where(F.col("date").isin([date for date in dates if date]) | F.col("date").isNull())
    rows = rows.withColumn("file", F.substring_index("_metadata.file_path", "/", -2)).join(plan.drop("date"), "file")
    part = F.col("start") + F.pmod(F.xxhash64("id", "series_id", "timestamp"), "parts")
    dealt = rows.repartitionById(parts, part.cast("int")).sortWithinPartitions("date", "series_id", "timestamp")
    dealt.select(*TELEMETRY_SCHEMA.names).write.partitionBy("date").parquet(path)


def move_files(spark: SparkSession, table: str, run: str) -> None:
    """Move the files on a run's stored list that aren't in their place yet, and mark the run as finished."""
    moves = spark.read.parquet(f"{run}/moves").orderBy("file", "incoming")
    for move in moves.toLocalIterator():
        if move.incoming:
            storage.move(spark, f"{run}/new/{move.file}", f"{table}/{move.target}")
        else:
            storage.move(spark, f"{table}/{move.file}", f"{run}/old/{move.target}")
    spark.range(0).write.parquet(f"{run}/finished")


def compact(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of a telemetry table; returns date, rows, files_before and files_after for each of its dates.

    An interrupted earlier run is finished first; files_before counts what the table holds then.
    """
    runs = f"{table}_compaction"
    for run in storage.children(spark, runs):
        if storage.exists(spark, f"{run}/moves/_SUCCESS") and not storage.exists(spark, f"{run}/finished/_SUCCESS"):
            move_files(spark, table, run)
    run = f"{runs}/{uuid.uuid4().hex}"
    table_files(spark, table).write.parquet(f"{run}/files")
    before = spark.read.parquet(f"{run}/files")
    merge_plan(before, target_bytes).write.parquet(f"{run}/plan")
    plan = spark.read.parquet(f"{run}/plan")
    if not plan.isEmpty():
        write_merged(spark, table, plan, f"{run}/new")
        new = table_files(spark, f"{run}/new").select("file", F.regexp_replace("file", "/", f"/merged-{target_bytes}-").alias("target"), F.lit(True).alias("incoming"))
        old = plan.select("file", F.col("file").alias("target"), F.lit(False).alias("incoming"))
        old.union(new).write.parquet(f"{run}/moves")
        move_files(spark, table, run)
    table_files(spark, table).write.parquet(f"{run}/files_after")
    count = lambda files, name: files.groupBy("date").agg(F.sum("rows").alias("rows"), F.count("*").cast("int").alias(name))
    was, now = count(before, "files_before").alias("was"), count(spark.read.parquet(f"{run}/files_after"), "files_after").alias("now")
    return now.join(was, F.col("now.date").eqNullSafe(F.col("was.date")), "left").select("now.date", "now.rows", "files_before", "files_after")
