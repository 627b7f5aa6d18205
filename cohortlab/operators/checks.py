"""Reconciliation counts across study stages and validation of the inputs.

Counts are exact (``count_distinct``, not sketches): they are meant to be
compared across stages and runs.  Each stage is profiled by one grouped
aggregate whose output is a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.facts import row_copies
from cohortlab.sources.tables import INPUT_SCHEMAS, LINK_COLUMNS


def stage_counts(df: DataFrame, stage: str) -> DataFrame:
    """Rows, distinct cases, distinct sellers and rule-flag total, for all rows and per arm, in one pass.

    A stage without rows still has its row for all arms.
    """
    keys = [c for c in ("case_id", "user_token") if c in df.columns]
    rows = df.select("case_type", F.col("rule_flagged").cast("bigint").alias("flag"), *keys, F.lit(1).alias("one"))
    # grouping sets give no row for an empty table, so one row that counts nothing goes along
    nothing = df.sparkSession.range(1).select(*(F.lit(0 if c == "one" else None).cast(t).alias(c) for c, t in rows.dtypes))
    distinct = [(F.count_distinct(c) if c in keys else F.lit(None).cast("bigint")).alias(name) for c, name in (("case_id", "distinct_case_ids"), ("user_token", "distinct_sellers"))]
    counts = rows.unionByName(nothing).groupingSets([[], ["case_type"]], "case_type").agg(
        F.grouping("case_type").alias("all_arms"), F.sum("one").alias("row_count"), *distinct, F.sum("flag").alias("rule_flagged_sum")
    )
    named = counts.where("all_arms = 1 OR row_count > 0").withColumn("case_type", F.when(F.col("all_arms") == 1, "all").otherwise(F.col("case_type")))
    return named.select(F.lit(stage).alias("stage"), *[c for c in named.columns if c != "all_arms"])


def stage_reconciliation(stages: dict[str, DataFrame]) -> DataFrame:
    """``stage_counts`` of every named stage, as one long table."""
    return reduce(DataFrame.unionByName, [stage_counts(df, name) for name, df in stages.items()])


def validate_inputs(frames: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Row, quarantine and repeat counts per input, and the quarantined rows of each.

    ``frames`` must already be conformed to the declared schemas (reading does
    that and fails on a mismatch).  A row is quarantined when any of the
    columns that link it to the rest of the study is NULL.  One grouped pass
    over distinct rows gives all three counts.
    """
    rows = []
    quarantined = {}
    for name in INPUT_SCHEMAS:
        df = frames[name]
        link_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LINK_COLUMNS[name]])
        counted = row_copies(df)
        rows.append(
            counted.agg(
                F.sum("_copies").alias("rows_read"),
                F.coalesce(F.sum(F.when(link_null, F.col("_copies"))), F.lit(0)).alias("rows_quarantined"),
                (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
        quarantined[name] = df.where(link_null).withColumn("table_name", F.lit(name))
    report = reduce(DataFrame.unionByName, rows).select(
        "table_name",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.col("rows_quarantined").cast("bigint").alias("rows_quarantined"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )
    return report, quarantined
