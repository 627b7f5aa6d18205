"""Exports in one order across files."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlab.plans import jobs, studies
from cohortlab.sources import exports
from cohortlab.sources.tables import load_inputs


def _last(row, columns):
    """Sort key of a row: ascending, nulls last, strings by their bytes."""
    return [(row[c] is None, row[c].encode() if isinstance(row[c], str) else row[c] if row[c] is not None else 0) for c in columns]


def test_rows_run_on_in_order_from_file_to_file(spark, scratch):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "B", "é", "zz", "a"]), rng.choice([None, 1, 2, 3]), k // 2) for k in range(5000)]  # with repeated rows and a frequent first value
    table = spark.createDataFrame(rows, "s string, n int, k long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else these few rows go to one file
    try:
        exports.write_ordered(table, ["s", "n", "k"], f"{scratch}/x")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{scratch}/x").select(F.input_file_name()).distinct().count() > 3
    got = sorted(exports.read_ordered(spark, f"{scratch}/x").collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.s, r.n, r.k) for r in got] == sorted(rows, key=lambda r: _last(dict(zip("snk", r)), "snk"))
    assert exports.ordered_export(table.limit(0), ["s"], f"{scratch}/none").count() == 0


def test_case_list_holds_every_case_row_in_order(spark, odd):
    got = sorted(jobs.ordered_case_list(spark, odd).collect(), key=lambda r: r.position)
    case_rows = studies.build_population(load_inputs(spark, odd)).case_rows
    order = ["case_date", "user_token", *(c for c in case_rows.columns if c not in ("case_date", "user_token"))]
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert [[r[c] for c in order] for r in got] == [[r[c] for c in order] for r in sorted(case_rows.collect(), key=lambda r: _last(r, order))]
    dates = [r.case_date for r in got]
    assert isinstance(dates[0], dt.date) and len(set(dates)) > 1
