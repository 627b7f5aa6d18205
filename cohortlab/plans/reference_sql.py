"""Reference SQL (DuckDB dialect) for the jobs in ``jobs.py``.

Each constant states, over the raw input tables registered as views under
their own names, what one job returns.  Tests run them in DuckDB and compare
the results with the jobs' output.  The cohort chain and the studies have no
statement here; tests check them on small hand-made tables.

Computed columns are cast explicitly, because DuckDB widens integer sums to
HUGEINT and turns decimal division into DOUBLE.
"""

from __future__ import annotations

from cohortlab.config import DEFAULT_CONFIG as _C
from cohortlab.operators.windows import ALL_FEEDS as _FEEDS
from cohortlab.operators.windows import window_layout as _layout
from cohortlab.sources.tables import INPUT_SCHEMAS as _SCHEMAS

_UP, _LO = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fold(col: str) -> str:
    return f"translate({col}, '{_UP}', '{_LO}')"


def _dollars(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('{_C.target_tz}', timezone('{_C.source_tz}', {col})) AS DATE)"


_BLACKOUT = ", ".join(f"DATE '{d}'" for d in _C.blackout_dates)

# -- audit and case key sets ----------------------------------------------------------
TAGGED_CASE_IDS_SQL = f"""
SELECT DISTINCT case_id FROM audit_log
WHERE case_id IS NOT NULL AND {_fold('comment_text')} LIKE '{_C.tag_pattern}'
"""

EXCLUDED_ORIGIN_CASE_IDS_SQL = f"""
SELECT DISTINCT case_id FROM audit_log WHERE {_fold('from_value')} LIKE '{_C.exclude_pattern}'
"""

RULE_FLAGGED_CASE_IDS_SQL = f"""
SELECT DISTINCT case_id FROM credit_cases
WHERE case_id IS NOT NULL AND original_case_type LIKE '{_C.rule_pattern}'
"""

TAGGED_UNEXCLUDED_CASES_SQL = f"""
SELECT case_id FROM ({TAGGED_CASE_IDS_SQL}) t
WHERE case_id NOT IN (SELECT case_id FROM audit_log WHERE {_fold('from_value')} LIKE '{_C.exclude_pattern}')
"""

AUDIT_CASE_RULE_FLAGS_SQL = f"""
SELECT a.case_id, CAST(CASE WHEN r.case_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS rule_flagged
FROM (SELECT DISTINCT case_id FROM audit_log WHERE case_id IS NOT NULL) a
LEFT JOIN ({RULE_FLAGGED_CASE_IDS_SQL}) r ON a.case_id = r.case_id
"""

CASE_FIRST_TOKEN_DATE_SQL = """
SELECT case_id,
       CAST(MIN(CASE WHEN target_token IS NOT NULL THEN created_at END) AS DATE) AS first_token_date,
       MIN(CASE WHEN target_token IS NOT NULL THEN created_at END) AS first_token_at,
       CAST(COUNT(*) AS BIGINT) AS audit_rows,
       CAST(COUNT(target_token) AS BIGINT) AS token_rows
FROM audit_log WHERE case_id IS NOT NULL
GROUP BY case_id HAVING COUNT(target_token) > 0
"""

EXPOSED_SELLERS_SQL = """
SELECT DISTINCT target_token AS user_token FROM audit_log
WHERE target_token IS NOT NULL AND case_id IN (SELECT case_id FROM prior_test_cases WHERE case_id IS NOT NULL)
"""

FIRST_CASE_PER_SELLER_SQL = """
SELECT user_token, case_id, original_case_type, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_token
                               ORDER BY created_at, case_id, original_case_type NULLS LAST) AS rn
  FROM credit_cases WHERE user_token IS NOT NULL) t
WHERE rn = 1
"""

CONTROL_CASE_UTC_DATES_SQL = f"""
SELECT case_id, created_at, CAST(created_at AS DATE) AS local_date, {_utc_date('created_at')} AS utc_date,
       CAST(CASE WHEN CAST(created_at AS DATE) IN ({_BLACKOUT}) THEN 1 ELSE 0 END AS INTEGER) AS in_blackout
FROM (SELECT DISTINCT case_id, created_at FROM credit_cases WHERE original_case_type LIKE '{_C.control_pattern}') t
"""

CASE_TYPE_PATTERN_AUDIT_SQL = f"""
SELECT original_case_type, CAST(COUNT(*) AS BIGINT) AS case_rows,
       CAST(COUNT(DISTINCT case_id) AS BIGINT) AS distinct_cases,
       CAST(CASE WHEN original_case_type LIKE '{_C.rule_pattern}' THEN 1 ELSE 0 END AS INTEGER) AS matches_rule,
       CAST(CASE WHEN original_case_type LIKE '{_C.control_pattern}' THEN 1 ELSE 0 END AS INTEGER) AS matches_control
FROM credit_cases GROUP BY original_case_type
"""

DISTINCT_AUDIT_ROWS_SQL = "SELECT DISTINCT * FROM audit_log"

# -- the cohort chain, as CTEs --------------------------------------------------------


# -- case action views ----------------------------------------------------------------


CASE_ACTION_SELLER_SPAN_SQL = """
SELECT user_token, CAST(COUNT(*) AS BIGINT) AS case_rows, MIN(case_created_at) AS first_case_created_at,
       MAX(case_closed_at) AS last_case_closed_at, MIN(min_freeze_at) AS first_freeze_at,
       MIN(reserve_enabled_at) AS first_reserve_at, MAX(ssp_request_type) AS max_request_type
FROM case_actions WHERE user_token IS NOT NULL GROUP BY user_token
"""

CASE_ACTIONS_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC) AS rn FROM case_actions) t
WHERE rn = 1
"""

# -- fact views ----------------------------------------------------------------------------
DAILY_CHARGEBACKS_SQL = f"""
SELECT user_token, CAST(payment_created_at AS DATE) AS pmt_date,
       {_dollars('SUM(chargeback_cents)')} AS cb_dllr, {_dollars('SUM(loss_cents)')} AS loss_dllr
FROM chargebacks WHERE payment_created_at IS NOT NULL GROUP BY 1, 2
"""

SELLER_DAILY_VOLUME_SQL = f"""
SELECT user_token, payment_date, CAST(COUNT(DISTINCT unit_token) AS BIGINT) AS units,
       {_dollars('SUM(gpv_cents)')} AS gpv_dllr
FROM daily_payments GROUP BY 1, 2
"""

SELLER_DAILY_PROFIT_SQL = f"""
SELECT user_token, report_date, {_dollars('SUM(gross_profit_processing)')} AS gross_profit_processing_dllr,
       {_dollars('SUM(gross_profit)')} AS gross_profit_dllr
FROM daily_profit GROUP BY 1, 2
"""

SELLER_MONTHLY_VOLUME_SQL = f"""
SELECT user_token, CAST(date_trunc('month', payment_date) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT payment_date) AS BIGINT) AS active_days, {_dollars('SUM(gpv_cents)')} AS gpv_dllr
FROM daily_payments GROUP BY 1, 2
"""

SELLER_LIFETIME_DOLLARS_SQL = f"""
WITH p AS (SELECT user_token, MIN(payment_date) AS f, MAX(payment_date) AS l, COUNT(DISTINCT payment_date) AS d,
                  SUM(gpv_cents) AS g FROM daily_payments GROUP BY 1),
     c AS (SELECT user_token, SUM(chargeback_cents) AS cb, SUM(loss_cents) AS loss FROM chargebacks GROUP BY 1),
     k AS (SELECT user_token FROM p UNION SELECT user_token FROM c)
SELECT k.user_token, p.f AS first_payment_date, p.l AS last_payment_date,
       CAST(COALESCE(p.d, 0) AS BIGINT) AS active_days, {_dollars('COALESCE(p.g, 0)')} AS gpv_dllr,
       {_dollars('COALESCE(c.cb, 0)')} AS chargeback_dllr, {_dollars('COALESCE(c.loss, 0)')} AS loss_dllr
FROM k LEFT JOIN p ON k.user_token IS NOT DISTINCT FROM p.user_token
       LEFT JOIN c ON k.user_token IS NOT DISTINCT FROM c.user_token
"""


# Per payment month and days to dispute: distinct chargebacks, dollars and the running share of the month.
CHARGEBACK_LAG_PROFILE_SQL = f"""
WITH one AS (
  SELECT * FROM chargebacks WHERE chargeback_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chargeback_id
                             ORDER BY payment_created_at NULLS FIRST, disputed_at NULLS FIRST, chargeback_cents NULLS FIRST) = 1),
per_lag AS (
  SELECT CAST(date_trunc('month', payment_created_at) AS TIMESTAMP) AS pmt_month,
         CAST(date_diff('day', CAST(payment_created_at AS DATE), CAST(disputed_at AS DATE)) AS INTEGER) AS lag_days,
         CAST(COUNT(*) AS BIGINT) AS chargebacks, SUM(chargeback_cents) AS cents
  FROM one WHERE payment_created_at IS NOT NULL AND disputed_at IS NOT NULL GROUP BY 1, 2)
SELECT pmt_month, lag_days, chargebacks, {_dollars('COALESCE(cents, 0)')} AS chargeback_dllr,
       CAST(SUM(chargebacks) OVER (PARTITION BY pmt_month ORDER BY lag_days) AS DOUBLE)
         / SUM(chargebacks) OVER (PARTITION BY pmt_month) AS cumulative_share
FROM per_lag
"""


def _skew(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(rn AS INTEGER) AS rank, user_token, CAST(n AS BIGINT) AS rows,
       CAST(n AS DOUBLE) / (SELECT COUNT(*) FROM {table}) AS share
FROM (SELECT user_token, COUNT(*) AS n, row_number() OVER (ORDER BY COUNT(*) DESC, user_token) AS rn
      FROM {table} WHERE user_token IS NOT NULL GROUP BY user_token) t
WHERE rn <= 20"""


FACT_KEY_SKEW_SQL = " UNION ALL ".join(_skew(t) for t in ("daily_payments", "chargebacks", "daily_profit"))


def _dups(table: str) -> str:
    cols = ", ".join(f.name for f in _SCHEMAS[table].fields)
    return f"""
SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_copies, CAST(MAX(n) AS BIGINT) AS max_copies
FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {cols}) t"""


DUPLICATE_FACT_ROWS_SQL = " UNION ALL ".join(_dups(t) for t in ("daily_payments", "chargebacks", "daily_profit"))

# -- window sums ---------------------------------------------------------------------------


def _stage_counts(stage: str, source: str, has_case: bool, has_seller: bool) -> str:
    case = "CAST(COUNT(DISTINCT case_id) AS BIGINT)" if has_case else "CAST(NULL AS BIGINT)"
    seller = "CAST(COUNT(DISTINCT user_token) AS BIGINT)" if has_seller else "CAST(NULL AS BIGINT)"
    agg = f"CAST(COUNT(*) AS BIGINT) AS row_count, {case} AS distinct_case_ids, {seller} AS distinct_sellers, CAST(SUM(rule_flagged) AS BIGINT) AS rule_flagged_sum"
    return (
        f"SELECT '{stage}' AS stage, 'all' AS case_type, {agg} FROM {source}\n"
        f"UNION ALL SELECT '{stage}', case_type, {agg} FROM {source} GROUP BY case_type"
    )


# -- analysis of the studies --------------------------------------------------------------
_ANCHORS = (("case_created", "case_study"), ("ssp_sent", "request_study"))


def _pairs():
    cols = {(m.name, n, side): c for c, m, side, n in _layout(_FEEDS, _C.horizons)}
    return [(m.name, n, cols[(m.name, n, "pre")], cols[(m.name, n, "post")]) for f in _FEEDS for m in f.measures for n in _C.horizons]


_REACH = max(_C.horizons) + 1


def _balance(col: str) -> str:
    t = f"CAST({col} AS DOUBLE)"
    tm = f"AVG({t}) FILTER (WHERE case_type = 'test')"
    cm = f"AVG({t}) FILTER (WHERE case_type = 'control')"
    ts = f"STDDEV_SAMP({t}) FILTER (WHERE case_type = 'test')"
    cs = f"STDDEV_SAMP({t}) FILTER (WHERE case_type = 'control')"
    pooled = f"SQRT(({ts} * {ts} + {cs} * {cs}) / 2)"
    return (
        f"SELECT '{col}' AS metric, {tm} AS test_mean, {cm} AS control_mean, {ts} AS test_sd, {cs} AS control_sd,"
        f" CASE WHEN {pooled} > 0 THEN ({tm} - {cm}) / {pooled} END AS std_mean_diff"
        f" FROM case_study WHERE user_token IS NOT NULL"
    )


def _validation(table: str) -> str:
    fields = [f.name for f in _SCHEMAS[table].fields]
    from cohortlab.sources.tables import LINK_COLUMNS

    null = " OR ".join(f"{c} IS NULL" for c in LINK_COLUMNS[table])
    return (
        f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,"
        f" CAST(COUNT(*) FILTER (WHERE {null}) AS BIGINT) AS rows_quarantined,"
        f" CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(fields)} FROM {table}) d) AS BIGINT) AS repeated_rows"
        f" FROM {table}"
    )


INPUT_VALIDATION_SQL = "\nUNION ALL ".join(_validation(t) for t in _SCHEMAS)

