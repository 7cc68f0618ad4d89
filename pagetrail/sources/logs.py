"""Raw log readers.

Beacon logs are text files of JSON documents, one per line.  Each line keeps
the file it came from and its 1-based line number, because event order (and
so which value wins when events share a row key) follows arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetrail.session import written


def read_log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read beacon log files as ``log_file, line_no, received_at, value``.

    Line numbers take two passes, so that a huge file is never brought together
    in one task: lines are counted in each split that Spark reads, and what
    precedes a split in its file is added to a line's place inside the split.
    Both passes read the same splits.  ``received_at`` is the file's modification
    time, the best arrival time a plain file carries.
    """
    split = ["log_file", "_block"]
    raw = (spark.read.format("text").load(paths)
           .select(F.col("value"),
                   F.col("_metadata.file_path").alias("log_file"),
                   F.col("_metadata.file_modification_time").alias("received_at"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    # Written for its true size: with few splits, lines are numbered without a shuffle.
    splits = written(raw.groupBy(*split).agg(F.count(F.lit(1)).alias("_lines"),
                                             F.min("_pos").alias("_first")), "splits")
    upto = F.sum("_lines").over(Window.partitionBy("log_file").orderBy("_block"))
    splits = splits.select(*split, (upto - F.col("_lines") - F.col("_first") + 1).alias("_before"))
    return raw.join(splits, split).select(
        "log_file", (F.col("_before") + F.col("_pos")).alias("line_no"), "received_at", "value")


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Remove lines that are exactly empty (no trimming)."""
    return lines.where(F.col("value") != "")


def read_event_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read flat event-line text files as ``value, _file, _row``: the line and
    its position (file, then 1-based line number), which orders the events
    when they are merged into the store."""
    return read_log_lines(spark, paths).select(
        "value", F.col("log_file").alias("_file"), F.col("line_no").alias("_row"))
