"""Files whose rows stand in one order from the first file to the last."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder under the session's shared one that no earlier run has written; later runs sort behind it."""
    return f"{shared_root(spark)}/cohortlab-exports/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _number(pattern: str) -> Column:
    return F.regexp_extract(F.col("_file"), pattern, 1).cast("long")


def write_ordered(rows: DataFrame, order: list[str], folder: str) -> None:
    """Writes ``rows`` as Parquet, ascending by ``order`` with nulls last.

    Every task sorts one range of the order and writes it under its own number,
    so the files follow each other and no task sees all rows.  With columns
    enough in ``order``, frequent values of the first ones are split as well.
    """
    rows.orderBy(*(F.col(c).asc_nulls_last() for c in order)).write.parquet(folder)


def read_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``write_ordered`` with their ``position``, from 1 on and without gaps through all files.

    Only the files' row counts are summed up; a row's place in its file comes from the reader.
    """
    rows = spark.read.parquet(folder)
    placed = rows.select(F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"), *rows.columns)
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    following = Window.orderBy(_number(r"part-(\d+)"), _number(r"-c(\d+)\.")).rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("_file", F.coalesce(F.sum("_rows").over(following), F.lit(0)).alias("_before"))
    return placed.join(before, "_file").select((F.col("_before") + F.col("_row") + 1).alias("position"), *rows.columns)


def ordered_export(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Writes ``rows`` in order and returns what was written, with each row's position."""
    write_ordered(rows, order, folder)
    return read_ordered(rows.sparkSession, folder)
