"""Reference SQL (DuckDB dialect) stating what the named queries return.

The statements read the tables as views named ``payments``, ``ledger``, ``csv_landing``,
``api_responses`` and ``status_updates``.  They are written independently of the Spark code
and serve as its test oracle: the same question answered by a second engine.
"""

from __future__ import annotations

from itertools import combinations

from txnlens.plans.suite_sql import report_suite_statement


def _r2(x: str) -> str:
    """Round a double to two places, ties to even."""
    return f"(round_even(({x})::DOUBLE * 100, 0) / 100)"


def _exact(n: str, d: str, places: int, divide_by: int | None = None) -> str:
    """round(n / d, places) exactly, halves away from zero, for integer n and d; NULL on d = 0."""
    scale = 10**places
    div = divide_by if divide_by is not None else scale
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * {scale} * abs(({n})::HUGEINT) + abs(({d})::HUGEINT)) "
        f"// (2 * abs(({d})::HUGEINT)))::DOUBLE / {div} END)"
    )


_A = "round(amount_inr, 0)::BIGINT"
_VOL = (
    "count(transaction_id) AS {count}, "
    + _r2("coalesce(sum(amount_inr), 0)")
    + " AS total_amount, "
    + _r2("sum(amount_inr)::DOUBLE / nullif(count(amount_inr), 0)")
    + " AS avg_amount"
)
_FRAUD = (
    "count_if(fraud_flag)::BIGINT AS fraud_count, "
    + _r2("count_if(fraud_flag)::DOUBLE / nullif(count(transaction_id), 0) * 100")
    + " AS fraud_rate"
)


def _vol(count: str = "transaction_count") -> str:
    return _VOL.format(count=count)


def _grouped(keys: str, measures: str, order: str) -> str:
    nn = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"SELECT {keys}, {measures} FROM ledger WHERE {nn} GROUP BY {keys} ORDER BY {order}"


PEAK_HOURS_REPORT = _grouped("hour_of_day", _vol(), "transaction_count DESC, hour_of_day")
DAY_OF_WEEK_REPORT = _grouped("day_of_week", _vol(), "transaction_count DESC, day_of_week")
WEEKDAY_WEEKEND_REPORT = _grouped("is_weekend", _vol("total_transactions") + ", " + _FRAUD, "is_weekend")
MONTHLY_REPORT = (
    "SELECT month(timestamp)::INTEGER AS month, " + _vol() + " FROM ledger WHERE timestamp IS NOT NULL "
    "GROUP BY month(timestamp) ORDER BY month"
)
TRANSACTION_TYPE_REPORT = _grouped("transaction_type", _vol() + ", " + _FRAUD, "transaction_type")
MERCHANT_CATEGORY_REPORT = _grouped("merchant_category", _vol() + ", " + _FRAUD, "merchant_category")
TRANSACTION_STATUS_REPORT = _grouped("transaction_status", _vol(), "transaction_status")
STATE_REPORT = _grouped("sender_state", _vol() + ", " + _FRAUD, "total_amount DESC, sender_state")
FRAUD_BY_AGE_REPORT = _grouped(
    "sender_age_group", "count(transaction_id) AS total_transactions, " + _FRAUD, "fraud_rate DESC NULLS LAST, sender_age_group"
)
HIGH_RISK_MERCHANTS_REPORT = (
    "WITH g AS (SELECT merchant_category, count(transaction_id) AS total_transactions, "
    "count_if(fraud_flag)::BIGINT AS fraud_count, coalesce(sum(amount_inr), 0)::DOUBLE AS total_amount, "
    "sum(CASE WHEN fraud_flag THEN amount_inr END)::DOUBLE AS fraud_amount "
    "FROM ledger WHERE merchant_category IS NOT NULL GROUP BY merchant_category) "
    "SELECT merchant_category, total_transactions, fraud_count, total_amount, "
    + _r2("fraud_count::DOUBLE / nullif(total_transactions, 0) * 100")
    + " AS fraud_rate, CASE WHEN fraud_amount IS NULL OR (fraud_amount = 0 AND total_amount = 0) THEN 0.0 "
    "WHEN total_amount = 0 THEN NULL ELSE "
    + _r2("fraud_amount / total_amount * 100")
    + " END AS fraud_amount_percent FROM g ORDER BY fraud_rate DESC NULLS LAST, merchant_category"
)
BANK_PAIR_REPORT = _grouped(
    "sender_bank, receiver_bank",
    "count(transaction_id) AS transaction_count, " + _r2("coalesce(sum(amount_inr), 0)") + " AS total_amount",
    "transaction_count DESC, sender_bank, receiver_bank",
)
SAME_BANK_REPORT = (
    "SELECT coalesce(sender_bank = receiver_bank, false) AS same_bank, " + _vol() + ", " + _FRAUD
    + " FROM ledger GROUP BY 1 ORDER BY same_bank"
)
AGE_PAIR_REPORT = _grouped(
    "sender_age_group, receiver_age_group", _vol(), "transaction_count DESC, sender_age_group, receiver_age_group"
)
DEVICE_TYPE_REPORT = _grouped("device_type", _vol() + ", " + _FRAUD, "device_type")
NETWORK_TYPE_REPORT = _grouped("network_type", _vol() + ", " + _FRAUD, "network_type")
DEVICE_NETWORK_REPORT = _grouped(
    "device_type, network_type",
    "count(transaction_id) AS transaction_count, " + _FRAUD,
    "fraud_rate DESC NULLS LAST, device_type, network_type",
)
FRAUD_SUMMARY_REPORT = (
    "WITH s AS (SELECT count(*) AS n, count_if(fraud_flag) AS f FROM ledger) "
    "SELECT 'total_transactions' AS metric, n::DOUBLE AS value FROM s UNION ALL "
    "SELECT 'fraud_transactions', f::DOUBLE FROM s UNION ALL "
    "SELECT 'fraud_rate_percent', " + _r2("f::DOUBLE / nullif(n, 0) * 100") + " FROM s"
)
AMOUNT_DISTRIBUTION_REPORT = (
    "WITH v AS (SELECT amount_inr::DOUBLE AS x FROM ledger WHERE amount_inr IS NOT NULL), "
    "s AS (SELECT count(x)::DOUBLE AS c, avg(x) AS m, stddev_samp(x) AS sd, min(x) AS lo, "
    "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS hi FROM v) "
    "SELECT 'count' AS statistic, c AS statistics FROM s UNION ALL SELECT 'mean', m FROM s UNION ALL "
    "SELECT 'std', sd FROM s UNION ALL SELECT 'min', lo FROM s UNION ALL SELECT '25%', q1 FROM s UNION ALL "
    "SELECT '50%', q2 FROM s UNION ALL SELECT '75%', q3 FROM s UNION ALL SELECT 'max', hi FROM s"
)

# ---------------------------------------------------------------------------- database-style views


def _count_view(keys: str) -> str:
    return f"SELECT {keys}, count(*) AS transaction_count FROM ledger GROUP BY ALL ORDER BY transaction_count DESC NULLS FIRST"


def _fraud_view(keys: str) -> str:
    return (
        f"SELECT {keys}, count(*) AS total_transactions, sum(fraud_flag::INTEGER)::BIGINT AS fraud_transactions "
        "FROM ledger GROUP BY ALL ORDER BY fraud_transactions DESC NULLS FIRST"
    )


def _risk(keys: str, ranked: bool) -> str:
    rate = _exact("sum(fraud_flag::INTEGER) * 100", "count(fraud_flag)", 2)
    base = (
        f"SELECT {keys}, count(*) AS total_transactions, sum(fraud_flag::INTEGER)::BIGINT AS total_frauds, "
        f"{rate} AS fraud_rate_percentage FROM ledger GROUP BY ALL"
    )
    if not ranked:
        return base + " ORDER BY fraud_rate_percentage DESC NULLS FIRST"
    return (
        f"SELECT *, (rank() OVER (ORDER BY fraud_rate_percentage DESC NULLS FIRST))::INTEGER AS fraud_risk_rank "
        f"FROM ({base}) ORDER BY fraud_risk_rank"
    )


PEAK_HOURS_VIEW = _count_view("hour_of_day")
DAY_OF_WEEK_VIEW = _count_view("day_of_week")
BANK_PAIR_VIEW = _count_view("sender_bank, receiver_bank")
AGE_PAIR_VIEW = _count_view("sender_age_group, receiver_age_group")
STATE_VIEW = _count_view("sender_state")
NETWORK_VIEW = _count_view("network_type")
FRAUD_BY_TYPE_VIEW = _fraud_view("transaction_type")
FRAUD_BY_CATEGORY_VIEW = _fraud_view("merchant_category")
FRAUD_BY_DEVICE_NETWORK_VIEW = _fraud_view("device_type, network_type")
DEVICE_NETWORK_RISK_VIEW = _risk("device_type, network_type", ranked=True)
DEVICE_NETWORK_RATE_VIEW = _risk("device_type, network_type", ranked=False)
SENDER_AGE_RISK_VIEW = _risk("sender_age_group", ranked=True)
HOUR_TRENDS_VIEW = (
    f"WITH g AS (SELECT hour_of_day, sum({_A})::BIGINT AS total_amount, count(*) AS total_transactions "
    "FROM ledger GROUP BY hour_of_day), t AS (SELECT *, sum(total_amount) OVER () AS grand FROM g) "
    "SELECT hour_of_day, total_amount, total_transactions, "
    + _exact("total_amount", "grand", 4, divide_by=100)
    + " AS percentage_of_total_amount, (sum(total_transactions) OVER (ORDER BY hour_of_day ASC NULLS LAST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_transactions "
    "FROM t ORDER BY hour_of_day ASC NULLS LAST"
)
STATE_BANK_RANK_VIEW = (
    f"WITH g AS (SELECT sender_state, sender_bank, sum({_A})::BIGINT AS total_amount FROM ledger "
    "GROUP BY sender_state, sender_bank HAVING sum(round(amount_inr, 0)) > 0) "
    "SELECT *, (rank() OVER (PARTITION BY sender_state ORDER BY total_amount DESC))::INTEGER AS rank_in_state "
    "FROM g ORDER BY sender_state ASC NULLS LAST, rank_in_state, sender_bank"
)
ABOVE_MEAN_BY_CATEGORY_VIEW = (
    f"WITH s AS (SELECT sum({_A}) AS sa, count({_A}) AS na FROM ledger) "
    f"SELECT merchant_category, avg({_A})::DOUBLE AS avg_amount, count(*) AS total_transactions "
    "FROM ledger, s WHERE na > 0 AND amount_inr * na > sa GROUP BY merchant_category "
    "ORDER BY avg_amount DESC NULLS FIRST"
)
WEEKDAY_WEEKEND_VIEW = (
    f"WITH g AS (SELECT is_weekend, count(*) AS total_transactions, sum({_A})::BIGINT AS total_amount, "
    f"count({_A}) AS n_a, sum(fraud_flag::INTEGER)::BIGINT AS fraud_transactions FROM ledger GROUP BY is_weekend) "
    "SELECT is_weekend, total_transactions, total_amount, "
    + _exact("total_amount", "n_a", 2)
    + " AS avg_transaction_amount, fraud_transactions, "
    + _exact("fraud_transactions * 100", "total_transactions", 2)
    + " AS fraud_rate_percentage FROM g ORDER BY is_weekend ASC NULLS LAST"
)
HIGH_RISK_CATEGORY_VIEW = (
    f"WITH g AS (SELECT merchant_category, sum({_A})::BIGINT AS total_amount, "
    "sum(fraud_flag::INTEGER)::BIGINT AS total_fraud_transactions, "
    "(coalesce(sum(CASE WHEN fraud_flag THEN amount_inr END), 0) * 100)::HUGEINT AS fraud_cents "
    "FROM ledger GROUP BY merchant_category), r AS (SELECT merchant_category, total_amount, total_fraud_transactions, "
    + _exact("fraud_cents", "total_amount", 2)
    + " AS fraud_amount_percentage FROM g) "
    "SELECT *, (rank() OVER (ORDER BY fraud_amount_percentage DESC NULLS FIRST))::INTEGER AS risk_rank "
    "FROM r ORDER BY risk_rank"
)

# ---------------------------------------------------------------------------- profiles and checks

COMPLETENESS_PROFILE = (
    "SELECT count(*) AS total_rows, count(transaction_id) AS id_count, count(timestamp) AS timestamp_count, "
    "count(transaction_type) AS type_count, count(amount_inr) AS amount_count, count(fraud_flag) AS fraud_count FROM ledger"
)
REPEATED_IDS_PROFILE = (
    "SELECT transaction_id, count(*) AS count FROM ledger WHERE transaction_id IS NOT NULL "
    "GROUP BY transaction_id HAVING count(*) > 1"
)
AMOUNT_RANGE_PROFILE = (
    "SELECT min(amount_inr) AS min_amount, max(amount_inr) AS max_amount, "
    "sum(amount_inr)::DOUBLE / nullif(count(amount_inr), 0) AS avg_amount FROM ledger"
)
TIME_RANGE_PROFILE = "SELECT min(timestamp) AS first_transaction, max(timestamp) AS last_transaction FROM ledger"
SIGMA_OUTLIERS = (
    "WITH s AS (SELECT avg(amount_inr::DOUBLE) AS m, stddev_samp(amount_inr::DOUBLE) AS sd FROM ledger) "
    "SELECT ledger.* FROM ledger, s WHERE sd > 0 AND (amount_inr::DOUBLE < m - 3 * sd OR amount_inr::DOUBLE > m + 3 * sd)"
)
PAYMENT_NULL_PROFILE = (
    "WITH c AS (UNPIVOT (SELECT "
    + ", ".join(
        f"count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'amount_inr' else ''}) AS {c}"
        for c in (
            "transaction_id", "timestamp", "transaction_type", "merchant_category", "amount_inr",
            "transaction_status", "sender_age_group", "receiver_age_group", "sender_state", "sender_bank",
            "receiver_bank", "device_type", "network_type", "fraud_flag", "retry_count", "updated_at", "landed_at",
        )
    )
    + " FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE null_count) "
    "SELECT column_name, null_count::BIGINT AS null_count, null_count::DOUBLE / (SELECT count(*) FROM payments) * 100 "
    "AS null_percentage FROM c WHERE null_count > 0"
)
EXTRACT_CHECK = "SELECT count(*) AS row_count, 17 AS column_count, count(*) >= 1 AS passed FROM payments"
LOAD_CHECK = (
    "SELECT count(*) AS row_count, []::VARCHAR[] AS absent_columns, "
    "count(*) > 0 AND count(transaction_id) > 0 AND count(timestamp) > 0 AND count(amount_inr) > 0 AS passed FROM ledger"
)
_LIMITS = {
    "transaction_id": 20, "transaction_type": 50, "merchant_category": 50, "transaction_status": 20,
    "sender_age_group": 20, "receiver_age_group": 20, "sender_state": 50, "sender_bank": 50,
    "receiver_bank": 50, "device_type": 50, "network_type": 50, "day_of_week": 20,
}
CONSTRAINT_VIOLATIONS = (
    "SELECT 'transaction_id_not_null' AS rule, count_if(transaction_id IS NULL)::BIGINT AS violations FROM ledger "
    "UNION ALL SELECT 'timestamp_not_null', count_if(timestamp IS NULL)::BIGINT FROM ledger "
    "UNION ALL SELECT 'transaction_id_unique', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM ledger "
    "WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1) "
    + " ".join(
        f"UNION ALL SELECT 'max_length_{c}', count_if(length({c}) > {n})::BIGINT FROM ledger" for c, n in _LIMITS.items()
    )
)
QUALITY_CHECKS = (
    "WITH n AS (SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, "
    "greatest("
    + ", ".join(
        f"count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'amount_inr' else ''})"
        for c in (
            "transaction_id", "timestamp", "transaction_type", "merchant_category", "amount_inr",
            "transaction_status", "sender_age_group", "receiver_age_group", "sender_state", "sender_bank",
            "receiver_bank", "device_type", "network_type", "fraud_flag", "retry_count", "updated_at", "landed_at",
        )
    )
    + ") AS worst FROM payments) "
    "SELECT 'max_null_percentage' AS check_name, coalesce(worst::DOUBLE / nullif(rows, 0) * 100, 0) AS observed, "
    "5.0::DOUBLE AS threshold, coalesce(worst::DOUBLE / nullif(rows, 0) * 100, 0) <= 5.0 AS passed FROM n "
    "UNION ALL SELECT 'min_record_count', rows::DOUBLE, 1000.0, rows >= 1000 FROM n "
    "UNION ALL SELECT 'duplicate_threshold', coalesce((rows - distinct_rows)::DOUBLE / nullif(rows, 0), 0), 0.1, "
    "coalesce((rows - distinct_rows)::DOUBLE / nullif(rows, 0), 0) <= 0.1 FROM n"
)

# ---------------------------------------------------------------------------- row-level rules

REPEATED_IDS_DELETED = (
    "SELECT * FROM ledger WHERE transaction_id IS NULL OR transaction_id NOT IN "
    "(SELECT transaction_id FROM ledger WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
)
NULL_KEYS_DELETED = "SELECT * FROM ledger WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL"
AMOUNT_ZERO_FILLED = "SELECT * REPLACE (coalesce(amount_inr, 0)::DECIMAL(10,2) AS amount_inr) FROM ledger"
EXACT_COPIES_REMOVED = "SELECT DISTINCT * FROM payments"
TEXT_UNKNOWN_FILLED = (
    "SELECT * REPLACE ("
    + ", ".join(
        f"coalesce({c}, 'Unknown') AS {c}"
        for c in (
            "transaction_type", "merchant_category", "transaction_status", "sender_age_group", "receiver_age_group",
            "sender_state", "sender_bank", "receiver_bank", "device_type", "network_type",
        )
    )
    + ") FROM payments"
)
RETRY_MEDIAN_FILLED = (
    "SELECT * REPLACE (coalesce(retry_count::DOUBLE, (SELECT quantile_cont(retry_count::DOUBLE, 0.5) FROM payments)) "
    "AS retry_count) FROM payments"
)
_TS_TEXT = r"'^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'"
TIMESTAMPS_PARSED = (
    f"SELECT * REPLACE (CASE WHEN regexp_matches(timestamp, {_TS_TEXT}) THEN try_cast(timestamp AS TIMESTAMP) END "
    "AS timestamp) FROM payments"
)
_TEXT_COLS = (
    "transaction_id", "timestamp", "transaction_type", "merchant_category", "transaction_status", "sender_age_group",
    "receiver_age_group", "sender_state", "sender_bank", "receiver_bank", "device_type", "network_type", "fraud_flag",
)
TEXT_NORMALIZED = (
    "SELECT * REPLACE ("
    + ", ".join(rf"upper(regexp_replace({c}, '^\s+|\s+$', '', 'g')) AS {c}" for c in _TEXT_COLS)
    + ") FROM payments"
)
FLAGS_PARSED = (
    r"SELECT * REPLACE (coalesce(lower(regexp_replace(fraud_flag, '^\s+|\s+$', '', 'g')) "
    "IN ('true', 't', 'yes', 'y', '1'), false) AS fraud_flag) FROM payments"
)
IQR_KEPT = (
    "WITH q AS (SELECT quantile_cont(amount_inr, 0.25) AS q1, quantile_cont(amount_inr, 0.75) AS q3 "
    "FROM payments WHERE NOT isnan(amount_inr)) "
    "SELECT payments.* FROM payments, q WHERE NOT isnan(amount_inr) "
    "AND amount_inr BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
)
ZSCORE_KEPT = (
    "WITH s AS (SELECT avg(amount_inr) AS m, stddev_samp(amount_inr) AS sd FROM payments WHERE NOT isnan(amount_inr)) "
    "SELECT payments.* FROM payments, s WHERE amount_inr IS NOT NULL AND NOT isnan(amount_inr) "
    "AND (sd IS NULL OR sd = 0 OR abs(amount_inr - m) / sd < 3)"
)
_FILL_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in (
        "landed_at", "transaction_id", "timestamp", "transaction_type", "merchant_category", "amount_inr",
        "transaction_status", "sender_age_group", "receiver_age_group", "sender_state", "sender_bank",
        "receiver_bank", "device_type", "network_type", "fraud_flag", "retry_count", "updated_at",
    )
)
FORWARD_BACKWARD_FILLED = (
    "SELECT * REPLACE ("
    + ", ".join(
        f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (ORDER BY {_FILL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING "
        f"AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER (ORDER BY {_FILL_ORDER} ROWS BETWEEN CURRENT ROW "
        f"AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in ("updated_at", "landed_at")
    )
    + ") FROM payments"
)
FEATURES_DERIVED = (
    "SELECT * REPLACE (hour(timestamp)::INTEGER AS hour_of_day, strftime(timestamp, '%A') AS day_of_week, "
    "coalesce(dayofweek(timestamp) IN (0, 6), false) AS is_weekend), month(timestamp)::INTEGER AS month, "
    "quarter(timestamp)::INTEGER AS quarter, year(timestamp)::INTEGER AS year, "
    "CASE WHEN amount_inr <= 0 THEN NULL WHEN amount_inr <= 100 THEN 'Small' WHEN amount_inr <= 1000 THEN 'Medium' "
    "WHEN amount_inr <= 10000 THEN 'Large' WHEN amount_inr > 10000 THEN 'Very Large' END AS amount_category, "
    "CASE WHEN amount_inr > -1 THEN ln(1 + amount_inr::DOUBLE) END AS log_amount, "
    "sender_age_group || '_to_' || receiver_age_group AS age_group_interaction, "
    "coalesce(sender_bank = receiver_bank, false) AS same_bank_transfer FROM ledger"
)
STATUS_MERGED = (
    "WITH u AS (SELECT DISTINCT ON (update_id) * FROM status_updates WHERE transaction_id IS NOT NULL), "
    "w AS (SELECT transaction_id, arg_max(new_status, (updated_at, update_id)) AS s, "
    "max(updated_at) AS t FROM u GROUP BY transaction_id) "
    "SELECT l.* REPLACE (CASE WHEN w.t IS NOT NULL AND (l.updated_at IS NULL OR l.updated_at < w.t) THEN w.s "
    "ELSE l.transaction_status END AS transaction_status, CASE WHEN w.t IS NOT NULL AND (l.updated_at IS NULL "
    "OR l.updated_at < w.t) THEN w.t ELSE l.updated_at END AS updated_at) FROM ledger l LEFT JOIN w USING (transaction_id)"
)
_BY_TIME = "(PARTITION BY transaction_id ORDER BY t)"
STATUS_HISTORY = (
    "WITH e AS (SELECT transaction_id, updated_at AS t, 1 AS stored, 0 AS update_id, transaction_status AS s FROM ledger "
    "WHERE transaction_id IS NOT NULL UNION ALL SELECT transaction_id, updated_at, 0, update_id, new_status "
    "FROM status_updates WHERE transaction_id IN (SELECT transaction_id FROM ledger)), "
    "f AS (SELECT DISTINCT ON (transaction_id, t) transaction_id, t, s FROM e "
    "ORDER BY transaction_id, t, stored DESC, update_id DESC, s DESC NULLS LAST), "
    f"g AS (SELECT *, lag(t) OVER {_BY_TIME} IS NULL OR s IS DISTINCT FROM lag(s) OVER {_BY_TIME} AS starts FROM f) "
    f"SELECT transaction_id, s AS status, t AS valid_from, lead(t) OVER {_BY_TIME} AS valid_to, "
    f"lead(t) OVER {_BY_TIME} IS NULL AS is_current FROM g WHERE starts"
)
_PATTERN_KEYS = (
    "transaction_type", "merchant_category", "sender_age_group", "receiver_age_group", "sender_state", "sender_bank",
    "receiver_bank", "device_type", "network_type", "hour_of_day", "amount_category",
)
_PATTERN_SETS = ", ".join(f"({', '.join(s)})" for n in (1, 2, 3) for s in combinations(_PATTERN_KEYS, n))
RISK_PATTERNS = (
    "WITH t AS (SELECT *, CASE WHEN amount_inr <= 0 THEN NULL WHEN amount_inr <= 100 THEN 'Small' WHEN amount_inr <= 1000 "
    "THEN 'Medium' WHEN amount_inr <= 10000 THEN 'Large' WHEN amount_inr > 10000 THEN 'Very Large' END AS amount_category "
    "FROM ledger), o AS (SELECT count(*) AS rows, count_if(fraud_flag) AS frauds FROM ledger), "
    f"g AS (SELECT {', '.join(_PATTERN_KEYS)}, count(*) AS n, count_if(fraud_flag)::BIGINT AS f, "
    + " + ".join(f"(grouping({k}) = 0 AND {k} IS NULL)::INTEGER" for k in _PATTERN_KEYS)
    + f" AS missing FROM t GROUP BY GROUPING SETS ({_PATTERN_SETS})) "
    f"SELECT {', '.join(_PATTERN_KEYS)}, n AS transaction_count, f AS fraud_count, f / n * 100 AS fraud_rate, "
    "(f / n * 100) / (frauds / rows * 100) AS lift FROM g, o "
    "WHERE missing = 0 AND f > 0 AND n * 1000 >= rows AND f::HUGEINT * rows >= 2 * frauds::HUGEINT * n"
)
PROFILE_THEN_CLEANUP = (
    "SELECT * REPLACE (coalesce(amount_inr, 0)::DECIMAL(10,2) AS amount_inr) FROM ledger "
    "WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL AND transaction_id NOT IN "
    "(SELECT transaction_id FROM ledger WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
)

_LEDGER_COLUMNS = (
    "transaction_id, timestamp, transaction_type, merchant_category, amount_inr, transaction_status, sender_age_group, "
    "receiver_age_group, sender_state, sender_bank, receiver_bank, device_type, network_type, fraud_flag, hour_of_day, "
    "day_of_week, is_weekend, updated_at"
)
_AFTER_CLEANUP = PROFILE_THEN_CLEANUP.replace("FROM ledger", "FROM merged")
VERSION_CHANGES = (
    f"WITH merged AS ({STATUS_MERGED}), cleaned AS ({_AFTER_CLEANUP}), moves AS ("
    + " UNION ALL ".join(
        f"SELECT {v} AS version, {sign} AS copies, {_LEDGER_COLUMNS} FROM {t}"
        for v, after, before in ((2, "merged", "ledger"), (3, "cleaned", "merged"), (4, "ledger", "cleaned"))
        for sign, t in ((1, after), (-1, before))
    )
    + "), sums AS (SELECT version, sum(copies)::BIGINT AS change, "
    + f"{_LEDGER_COLUMNS} FROM moves GROUP BY version, {_LEDGER_COLUMNS}) "
    + "SELECT version, CASE WHEN change > 0 THEN 'added' ELSE 'removed' END AS change, abs(change) AS copies, "
    + f"{_LEDGER_COLUMNS} FROM sums WHERE sums.change <> 0"
)
_SEGMENTS = ("transaction_type", "merchant_category", "sender_state", "sender_age_group", "device_type", "network_type")
SEGMENT_ANOMALIES = (
    "WITH s AS ("
    + " UNION ALL ".join(f"SELECT timestamp::DATE AS day, '{a}' AS attribute, {a} AS segment, fraud_flag FROM ledger WHERE timestamp IS NOT NULL" for a in _SEGMENTS)
    + "), c AS (SELECT attribute, segment, day, 'transaction_count' AS measure, count(*) AS n FROM s WHERE segment IS NOT NULL GROUP BY ALL "
    "UNION ALL SELECT attribute, segment, day, 'fraud_count', count_if(fraud_flag) FROM s WHERE segment IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM s), "
    "k AS (SELECT DISTINCT attribute, segment, measure FROM c), "
    "f AS (SELECT k.*, d.day, coalesce(c.n, 0)::BIGINT AS observed FROM k CROSS JOIN d LEFT JOIN c USING (attribute, segment, measure, day)), "
    "w AS (SELECT *, count(*) OVER b AS days, avg(observed) OVER b AS expected, stddev_samp(observed) OVER b AS deviation FROM f "
    "WINDOW b AS (PARTITION BY attribute, segment, measure ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT day, attribute, segment, measure, observed, expected, deviation, abs(observed - expected) > 3 * deviation + 1e-9 AS is_anomaly "
    "FROM w WHERE days = 28 AND expected >= 5"
)
_IDENTIFYING = ("transaction_type", "merchant_category", "sender_state", "month", "sender_age_group", "sender_bank", "device_type")
_TOGETHER = f"count(*) OVER (PARTITION BY {', '.join(_IDENTIFYING)})"
ANONYMISED = (
    f"WITH cleaned AS ({PROFILE_THEN_CLEANUP}), r7 AS (SELECT transaction_type, merchant_category, sender_state, "
    "date_trunc('month', timestamp)::DATE AS month, sender_age_group, sender_bank, device_type, "
    "CASE WHEN amount_inr <= 0 THEN NULL WHEN amount_inr <= 100 THEN 'Small' WHEN amount_inr <= 1000 THEN 'Medium' "
    "WHEN amount_inr <= 10000 THEN 'Large' ELSE 'Very Large' END AS amount_category, fraud_flag FROM cleaned), "
    + ", ".join(f"r{i} AS (SELECT * REPLACE (CASE WHEN {_TOGETHER} >= 10 THEN {c} END AS {c}) FROM r{i + 1})" for i, c in reversed(list(enumerate(_IDENTIFYING))))
    + f" SELECT * FROM r0 QUALIFY {_TOGETHER} >= 10"
)

# Query name -> the statement stating its result.  FORWARD_BACKWARD_FILLED orders rows tied
# on the fill order by their remaining columns, as the Spark job does.
REFERENCE_SQL: dict[str, str] = {
    "report_peak_hours": PEAK_HOURS_REPORT,
    "report_day_of_week_trends": DAY_OF_WEEK_REPORT,
    "report_weekday_vs_weekend": WEEKDAY_WEEKEND_REPORT,
    "report_monthly_trends": MONTHLY_REPORT,
    "report_transaction_type_analysis": TRANSACTION_TYPE_REPORT,
    "report_merchant_category_analysis": MERCHANT_CATEGORY_REPORT,
    "report_transaction_status_analysis": TRANSACTION_STATUS_REPORT,
    "report_amount_distribution": AMOUNT_DISTRIBUTION_REPORT,
    "report_state_wise_analysis": STATE_REPORT,
    "report_fraud_summary": FRAUD_SUMMARY_REPORT,
    "report_fraud_by_age_group": FRAUD_BY_AGE_REPORT,
    "report_high_risk_merchants": HIGH_RISK_MERCHANTS_REPORT,
    "report_bank_pair_analysis": BANK_PAIR_REPORT,
    "report_same_bank_vs_different": SAME_BANK_REPORT,
    "report_age_group_interactions": AGE_PAIR_REPORT,
    "report_device_type_analysis": DEVICE_TYPE_REPORT,
    "report_network_type_analysis": NETWORK_TYPE_REPORT,
    "report_device_network_analysis": DEVICE_NETWORK_REPORT,
    "view_peak_hours": PEAK_HOURS_VIEW,
    "view_day_of_week_trends": DAY_OF_WEEK_VIEW,
    "view_sender_vs_receiver": BANK_PAIR_VIEW,
    "view_bank_preferences": BANK_PAIR_VIEW,
    "view_age_group": AGE_PAIR_VIEW,
    "view_sender_state_transactions": STATE_VIEW,
    "view_network_type_analysis": NETWORK_VIEW,
    "view_fraud_transaction_type": FRAUD_BY_TYPE_VIEW,
    "view_fraud_merchant_category": FRAUD_BY_CATEGORY_VIEW,
    "view_fraud_device_type": FRAUD_BY_DEVICE_NETWORK_VIEW,
    "view_hour_of_day_trends": HOUR_TRENDS_VIEW,
    "view_sender_state_bank_amount": STATE_BANK_RANK_VIEW,
    "view_device_network_usage": DEVICE_NETWORK_RISK_VIEW,
    "view_device_network_usage_unranked": DEVICE_NETWORK_RATE_VIEW,
    "view_sender_age_group": SENDER_AGE_RISK_VIEW,
    "view_merchant_transaction_amount": ABOVE_MEAN_BY_CATEGORY_VIEW,
    "view_weekday_vs_weekend": WEEKDAY_WEEKEND_VIEW,
    "view_high_risk_merchant_categories": HIGH_RISK_CATEGORY_VIEW,
    "profile_completeness": COMPLETENESS_PROFILE,
    "profile_repeated_ids": REPEATED_IDS_PROFILE,
    "profile_amount_range": AMOUNT_RANGE_PROFILE,
    "profile_time_range": TIME_RANGE_PROFILE,
    "find_sigma_outliers": SIGMA_OUTLIERS,
    "profile_nulls": PAYMENT_NULL_PROFILE,
    "validate_extract": EXTRACT_CHECK,
    "validate_load": LOAD_CHECK,
    "check_constraints": CONSTRAINT_VIOLATIONS,
    "quality_gate": QUALITY_CHECKS,
    "drop_repeated_ids": REPEATED_IDS_DELETED,
    "drop_null_keys": NULL_KEYS_DELETED,
    "fill_amount_zero": AMOUNT_ZERO_FILLED,
    "dedup_exact": EXACT_COPIES_REMOVED,
    "fill_text_unknown": TEXT_UNKNOWN_FILLED,
    "fill_numeric_median": RETRY_MEDIAN_FILLED,
    "coerce_timestamps": TIMESTAMPS_PARSED,
    "normalize_text": TEXT_NORMALIZED,
    "coerce_booleans": FLAGS_PARSED,
    "filter_outliers_iqr": IQR_KEPT,
    "filter_outliers_zscore": ZSCORE_KEPT,
    "fill_forward_backward": FORWARD_BACKWARD_FILLED,
    "derive_features": FEATURES_DERIVED,
    "status_update_upsert": STATUS_MERGED,
    "status_update_stream_merge": STATUS_MERGED,
    "sql_profile_and_cleanup": PROFILE_THEN_CLEANUP,
    "transaction_status_history": STATUS_HISTORY,
    "fraud_risk_patterns": RISK_PATTERNS,
    "stored_table_rollback": VERSION_CHANGES,
    "segment_anomaly_monitor": SEGMENT_ANOMALIES,
    "anonymised_release": ANONYMISED,
    "report_suite": report_suite_statement(),
    "report_suite_sql": report_suite_statement(),
}
