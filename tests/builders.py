"""Small input tables built by the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.tables import INPUT_SCHEMAS, StudyInputs


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def inputs(spark: SparkSession, **rows: list[dict]) -> StudyInputs:
    return StudyInputs(**{name: table(spark, name, rows.get(name, [])) for name in INPUT_SCHEMAS})


def action(case_id: int, user: str | None, created: str | None, **kw) -> dict:
    row = {"case_id": case_id, "user_token": user, "case_subroute": "credit_review",
           "case_created_at": ts(created) if created else None, "loaded_at": ts("2023-12-31 00:00:00")}
    row.update({k: ts(v) if isinstance(v, str) and k.endswith("_at") else v for k, v in kw.items()})
    return row
