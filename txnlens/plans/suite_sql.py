"""The report suite as one SQL statement that Spark and other engines run alike.

The statement is made from the same report definitions as the Spark reports.  It reads the table
twice for the grouped reports and totals, and twice for the exact quartiles: once to count amounts by
blocks of ``BLOCK`` rupees, and once for the amounts of the few blocks that hold a quartile.  So no
window ever runs over more rows than there are blocks, or different amounts in one block.
"""

from __future__ import annotations

from txnlens.operators.reports import DISTRIBUTION_LABELS, REPORTS

BLOCK = 1000

# Group keys that are computed; all others are columns.
_KEYS = {
    "month": "CAST(month(timestamp) AS INT)",
    "same_bank": "coalesce(sender_bank = receiver_bank, FALSE)",
}

# Measure kinds: value before rounding, and whether it is rounded to two places.
_KINDS = {
    "count": ("CAST(ids AS DOUBLE)", False),
    "total": ("total", True),
    "total_unrounded": ("total", False),
    "mean": ("total / nullif(amounts, 0)", True),
    "fraud_count": ("CAST(frauds AS DOUBLE)", False),
    "fraud_rate": ("CAST(frauds AS DOUBLE) / nullif(ids, 0) * 100", True),
    "fraud_amount_percent": (
        "CASE WHEN fraud_total IS NULL OR (fraud_total = 0 AND total = 0) THEN 0 ELSE fraud_total / nullif(total, 0) * 100 END",
        True,
    ),
}


def _half_even(value: str) -> str:
    """``value`` rounded to two places, ties to even; engines name their own functions for it differently."""
    whole = f"CAST(floor({value} * 100) AS DOUBLE)"
    rest = f"({value} * 100 - {whole})"
    return f"({whole} + CASE WHEN {rest} > 0.5 OR ({rest} = 0.5 AND {whole} % 2 <> 0) THEN 1 ELSE 0 END) / 100"


def _rows(rows: list[tuple], name: str, columns: str) -> str:
    text = ",\n    ".join("(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in row) + ")" for row in rows)
    return f"(VALUES\n    {text}) AS {name}({columns})"


def report_suite_statement(table: str = "ledger") -> str:
    """SQL that returns (report, group_key, measure, value) of all eighteen reports over ``table``."""
    keys = list(dict.fromkeys(k for r in REPORTS for k in r.keys))
    sets = list(dict.fromkeys(r.keys for r in REPORTS))
    number = lambda r: sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in r.keys)
    measures = [(r.name, number(r), len(r.keys), name, kind) for r in REPORTS for name, kind in r.measures]
    rounded = ", ".join(f"'{k}'" for k, (_, is_rounded) in _KINDS.items() if is_rounded)
    kinds = "\n      ".join(f"WHEN '{k}' THEN {value}" for k, (value, _) in _KINDS.items())
    block = f"CAST(floor(amount_inr / {BLOCK}) AS BIGINT)"
    rate = "CAST(frauds AS DOUBLE) / nullif(all_rows, 0) * 100"
    summary = {"total_transactions": "CAST(all_rows AS DOUBLE)", "fraud_transactions": "CAST(frauds AS DOUBLE)", "fraud_rate_percent": _half_even(rate)}
    statistics = {"count": "CAST(amounts AS DOUBLE)", "mean": "mean", "std": "deviation", "min": "least", "max": "most"}
    single = [("fraud_summary", m, v) for m, v in summary.items()]
    single += [("amount_distribution", m, statistics.get(m, f"(SELECT max(amount) FROM quartiles WHERE label = '{m}')")) for m in DISTRIBUTION_LABELS]
    singles = "\nUNION ALL\n".join(f"SELECT '{r}', CAST(NULL AS STRING), '{m}', {v} FROM totals" for r, m, v in single)
    return f"""WITH keyed AS (
  SELECT {", ".join(f"{_KEYS.get(k, k)} AS {k}" for k in keys)}, transaction_id, amount_inr, fraud_flag
  FROM {table}
), grouped AS (
  SELECT grouping_id({", ".join(keys)}) AS id,
    concat_ws('|', {", ".join(f"CAST({k} AS STRING)" for k in keys)}) AS group_key,
    {" + ".join(f"CASE WHEN {k} IS NULL THEN 0 ELSE 1 END" for k in keys)} AS present,
    count(transaction_id) AS ids, count(amount_inr) AS amounts, count(CASE WHEN fraud_flag THEN 1 END) AS frauds,
    coalesce(CAST(sum(amount_inr) AS DOUBLE), 0) AS total,
    CAST(sum(CASE WHEN fraud_flag THEN amount_inr END) AS DOUBLE) AS fraud_total
  FROM keyed
  GROUP BY GROUPING SETS ({", ".join("(" + ", ".join(s) + ")" for s in sets)})
), measured AS (
  SELECT report, group_key, measure, kind, CASE kind
      {kinds} END AS value
  FROM grouped JOIN {_rows(measures, "measures", "report, report_id, key_count, measure, kind")}
    ON id = report_id AND present = key_count
), totals AS (
  SELECT count(*) AS all_rows, count(CASE WHEN fraud_flag THEN 1 END) AS frauds, count(amount_inr) AS amounts,
    avg(CAST(amount_inr AS DOUBLE)) AS mean, stddev_samp(CAST(amount_inr AS DOUBLE)) AS deviation,
    CAST(min(amount_inr) AS DOUBLE) AS least, CAST(max(amount_inr) AS DOUBLE) AS most
  FROM {table}
), blocks AS (
  SELECT {block} AS block, count(*) AS n FROM {table} WHERE amount_inr IS NOT NULL GROUP BY {block}
), block_ends AS (
  SELECT block, n, CAST(sum(n) OVER (ORDER BY block) AS BIGINT) AS up_to FROM blocks
), wanted AS (
  SELECT label, share * (amounts - 1) AS position,
    least(CAST(floor(share * (amounts - 1)) AS BIGINT) + side, amounts - 1) AS place
  FROM totals CROSS JOIN (VALUES ('25%', 0.25), ('50%', 0.5), ('75%', 0.75)) AS shares(label, share)
    CROSS JOIN (VALUES (0), (1)) AS sides(side)
  WHERE amounts > 0
), placed AS (
  SELECT label, position, block, place - (up_to - n) AS place
  FROM wanted JOIN block_ends ON place >= up_to - n AND place < up_to
), inside AS (
  SELECT {block} AS block, amount_inr AS amount, count(*) AS n FROM {table}
  WHERE {block} IN (SELECT block FROM placed) GROUP BY {block}, amount_inr
), inside_ends AS (
  SELECT block, CAST(amount AS DOUBLE) AS amount, n, CAST(sum(n) OVER (PARTITION BY block ORDER BY amount) AS BIGINT) AS up_to FROM inside
), quartiles AS (
  SELECT label, min(amount) + (max(amount) - min(amount)) * CAST(min(position) - floor(min(position)) AS DOUBLE) AS amount
  FROM placed JOIN inside_ends ON placed.block = inside_ends.block AND place >= up_to - n AND place < up_to
  GROUP BY label
)
SELECT report, group_key, measure, CASE WHEN kind IN ({rounded}) THEN {_half_even("value")} ELSE value END AS value FROM measured
UNION ALL
{singles}"""
