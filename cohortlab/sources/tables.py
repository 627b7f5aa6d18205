"""The seven study inputs: declared schemas, typed reads and validation.

Each input is one Parquet dataset under a root folder, named after the table
(``<root>/<table>.parquet``).  Reading checks every declared column against
the file schema and fails on a missing column or an incompatible type, so a
mistyped feed stops the job instead of producing wrong rows.  Safe widenings
(``int`` to ``bigint``, ``date`` kept as ``date``) are cast to the declared
type; the result has exactly the declared columns, in declared order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _TS, _D = T.LongType(), T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "audit_log": _schema(
        ("audit_id", _L), ("case_id", _L), ("target_token", _S), ("created_at", _TS),
        ("comment_text", _S), ("from_value", _S),
    ),
    "credit_cases": _schema(
        ("case_id", _L), ("user_token", _S), ("original_case_type", _S), ("created_at", _TS),
    ),
    "prior_test_cases": _schema(("case_id", _L)),
    "case_actions": _schema(
        ("case_id", _L), ("user_token", _S), ("case_subroute", _S), ("case_created_at", _TS),
        ("case_closed_at", _TS), ("min_freeze_at", _TS), ("max_freeze_at", _TS),
        ("min_unfreeze_at", _TS), ("max_unfreeze_at", _TS), ("reserve_enabled_at", _TS),
        ("ssp_token", _S), ("ssp_request_type", _S), ("ssp_sent_at", _TS),
        ("ssp_first_response_at", _TS), ("ssp_reviewed_status", _S), ("loaded_at", _TS),
    ),
    "daily_payments": _schema(
        ("user_token", _S), ("payment_date", _D), ("unit_token", _S), ("gpv_cents", _L),
    ),
    "chargebacks": _schema(
        ("chargeback_id", _L), ("user_token", _S), ("payment_created_at", _TS),
        ("disputed_at", _TS), ("chargeback_cents", _L), ("loss_cents", _L),
    ),
    "daily_profit": _schema(
        ("user_token", _S), ("report_date", _D), ("gross_profit_processing", _L),
        ("gross_profit", _L),
    ),
}

# Tables about the review of cases; the studies themselves don't need them.
REVIEW_SCHEMAS: dict[str, T.StructType] = {
    "case_outcomes": _schema(("case_id", _L), ("close_reason", _S), ("decided_at", _TS)),
    "request_deadlines": _schema(("ssp_token", _S), ("due_at", _TS), ("set_at", _TS)),
}

# Columns that link a row to the rest of the study; a NULL in any of them makes
# the row unusable as a key.
LINK_COLUMNS: dict[str, tuple[str, ...]] = {
    "audit_log": ("case_id",),
    "credit_cases": ("case_id",),
    "prior_test_cases": ("case_id",),
    "case_actions": ("case_id",),
    "daily_payments": ("user_token", "payment_date"),
    "chargebacks": ("user_token", "payment_created_at"),
    "daily_profit": ("user_token", "report_date"),
}

# Source types accepted for each declared type, beyond the declared type itself.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (),
    T.TimestampNTZType: (),
    T.DateType: (),
}


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it in an incompatible type."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Checks ``df`` against the declared schema of ``table`` and returns the declared columns.

    Money columns may also arrive as integral decimals, which are cast to
    ``bigint`` cents.
    """
    declared = (INPUT_SCHEMAS | REVIEW_SCHEMAS)[table]
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        src = actual.get(field.name.lower())
        if src is None:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        want = type(field.dataType)
        ok = isinstance(src, want) or isinstance(src, _WIDENINGS[want])
        if not ok and want is T.LongType and isinstance(src, T.DecimalType) and src.scale == 0:
            ok = True
        if not ok:
            raise SchemaMismatch(
                f"{table}.{field.name}: found {src.simpleString()}, expected {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        cols.append((c if isinstance(src, want) else c.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads one input table from ``root`` and conforms it to its declared schema."""
    return conform(spark.read.parquet(table_path(root, table)), table)


@dataclass(frozen=True)
class StudyInputs:
    """The seven inputs of a study, already conformed to their declared schemas."""

    audit_log: DataFrame
    credit_cases: DataFrame
    prior_test_cases: DataFrame
    case_actions: DataFrame
    daily_payments: DataFrame
    chargebacks: DataFrame
    daily_profit: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_inputs(spark: SparkSession, root: str, tables: tuple[str, ...] | None = None) -> StudyInputs:
    """Reads the inputs from ``root``; tables left out of ``tables`` are not touched.

    Reads are lazy: a table that a query never uses is never scanned, and the
    scans that are used get column pruning and filter pushdown from Catalyst.
    """
    names = tables or tuple(INPUT_SCHEMAS)
    frames = {}
    for name in INPUT_SCHEMAS:
        if name in names:
            frames[name] = read_input(spark, root, name)
        else:
            frames[name] = None
    return StudyInputs(**frames)
