"""Billing cycle settlement and post-settlement reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs.settle import PAYOUTS, settle_cycles, compute_cycle_settlement
from fibregrade.operators import settlement
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.history import INPUTS_BACKFILL_SQL
from fibregrade.plans.period import SETTLED_CYCLE
from fibregrade.rules import Cycle
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse


def cycle_grade(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Grade each provider on its track's metric over the final days of a cycle."""
    tables = Warehouse(spark, source_dir).read(*METRIC_SOURCES)
    return settlement.compute_cycle_grades(*tables, Cycle(cycle_end))


def grades_sql(
    end_date: str = "2024-01-15",
    optical_days: int = 5,
    sla_days: int = 15,
    prefix: str = "",
) -> str:
    """Build the DuckDB query for a cycle's grades, prepending `prefix` to source table names."""
    end_sql = f"DATE '{end_date}'"
    return f"""
    WITH providers AS (
        SELECT csp_id, first(optical_ok_rate ORDER BY snapshot_date, synced_at DESC)
            FILTER (snapshot_date >= date_trunc('month', {end_sql})) AS op0
        FROM {prefix}snapshots WHERE is_active AND csp_id <> '' AND snapshot_date <= {end_sql}
        GROUP BY csp_id
    ), facts AS (
        SELECT csp_id, true AS optical, optical_numerator AS good, optical_denominator AS total
        FROM {prefix}telemetry
        WHERE is_active AND {end_sql} - signal_date BETWEEN 0 AND {optical_days - 1}
        UNION ALL
        SELECT csp_id, false, resolved_within_tat::INT, 1 FROM {prefix}complaints
        WHERE is_active AND primary_class = 'SERVICE_ISSUE'
            AND {end_sql} - opened_at::DATE BETWEEN 0 AND {sla_days - 1}
    )
    SELECT DISTINCT ON (lower(p.csp_id)) lower(p.csp_id) AS csp_id, {sql.track("op0")} AS track,
        coalesce(sum(good), 0)::BIGINT AS good_n, coalesce(sum(total), 0)::BIGINT AS total_n,
        if(total_n > 0, {sql.percent("good_n", "total_n")}, NULL) AS pct,
        coalesce(pct >= 80, false) AS passed
    FROM providers p
    LEFT JOIN facts f ON f.csp_id = p.csp_id AND optical = coalesce(op0 < 75, false)
    GROUP BY p.csp_id, op0 ORDER BY p.csp_id DESC
    """


CYCLE_GRADE_SQL = grades_sql()


def outcomes_sql(
    grades_query: str = CYCLE_GRADE_SQL,
    end_date: str = "2024-01-15",
    cycle_days: int = 31,
) -> str:
    """Build a DuckDB subquery adding opt-in date, potential payout and paid status to grades."""
    return f"""(
        SELECT *, least(DATE '{end_date}' - opt_in_date + 1, {cycle_days})::INT AS paid_days,
            round(paid_days / {cycle_days} * 10000)::BIGINT AS stake,
            coalesce(opt_in_date <= DATE '{end_date}', false) AS enrolled, passed AND enrolled AS paid
        FROM ({grades_query}) LEFT JOIN (
            SELECT lower(trim(e.csp_id, ' ')) AS csp_id, min(opt_in_date) AS opt_in_date
            FROM enrollments e GROUP BY 1
        ) USING (csp_id)
    )"""


def cycle_payouts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cycle_end: date = SETTLED_CYCLE.end,
) -> DataFrame:
    """Settle a cycle, publish its grades and payouts, and return the payouts."""
    cycle = Cycle(cycle_end)
    output = OutputFolder.at(spark, output_dir)
    settle_cycles(Warehouse(spark, source_dir), output, [cycle])
    return output.read(PAYOUTS, {str(cycle_end)}).drop("cycle_end")


CYCLE_PAYOUTS_SQL = f"""
SELECT csp_id, track, pct, opt_in_date, paid_days, stake AS amount, stake < 10000 AS prorated
FROM {outcomes_sql()} WHERE paid
"""


def unpaid_providers(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Return the providers with no payout for a cycle, with the reason for each."""
    settlement_df = compute_cycle_settlement(
        Warehouse(spark, source_dir), Cycle(cycle_end)
    )
    return settlement.get_unpaid_providers(settlement_df)


UNPAID_PROVIDERS_SQL = f"""
SELECT csp_id, track, pct,
    CASE WHEN opt_in_date IS NULL THEN 'not_enrolled' WHEN NOT enrolled THEN 'joined_late'
        WHEN pct IS NULL THEN 'no_score' ELSE 'below_target' END AS reason
FROM {outcomes_sql()} WHERE NOT paid
"""


def payout_notices(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Build each paid provider's notice: amount, score, proration details and report link."""
    cycle = Cycle(cycle_end)
    return settlement.build_payout_notices(
        compute_cycle_settlement(Warehouse(spark, source_dir), cycle), cycle
    )


PAYOUT_NOTICES_SQL = f"""
SELECT csp_id, if(track = 'A', 'A', 'B') AS category,
    '₹' || {sql.format_indian_number("stake")} AS amount_text,
    concat_ws('.', tenths // 10, nullif(tenths % 10, 0)) AS pct_text,
    if(stake < 10000, {sql.format_day_month("opt_in_date")}, NULL) AS joined_text,
    if(stake < 10000, paid_days || '/31', NULL) AS days_text,
    {sql.report_link("csp_id", "true")} AS report_link
FROM (SELECT *, (10000 * good_n // total_n + 5) // 10 AS tenths FROM {outcomes_sql()} WHERE paid)
"""


def settlement_report_cards(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Build each provider's cycle-end report card with its outcome and supporting metrics."""
    cycle = Cycle(cycle_end)
    settlement_df = compute_cycle_settlement(Warehouse(spark, source_dir), cycle)
    return settlement.build_settlement_report_cards(settlement_df, cycle)


SETTLEMENT_REPORT_CARDS_SQL = f"""
SELECT csp_id, '16 दिसंबर से 15 जनवरी तक' AS cycle_label,
    CASE WHEN paid THEN if(stake < 10000, 'paid_prorated', 'paid_in_full')
        WHEN enrolled AND pct >= 75 THEN 'near_miss' ELSE reason END AS outcome,
    track, if(track = 'A', 'optical', 'sla') AS metric,
    if(track = 'A', DATE '2024-01-11', DATE '2024-01-01') AS graded_from,
    DATE '2024-01-15' AS graded_to, good_n, total_n, pct, {sql.band("pct")} AS band, passed,
    if(total_n > 0, greatest((4 * total_n + 4) // 5 - good_n, 0), NULL) AS short_by,
    opt_in_date, if(enrolled, o.paid_days, 0) AS paid_days, if(paid, stake, 0) AS amount,
    10000 - amount AS forgone, {sql.report_link("csp_id", "track = 'A'")} AS report_link
FROM {outcomes_sql()} o
LEFT JOIN (SELECT csp_id, reason FROM ({UNPAID_PROVIDERS_SQL})) USING (csp_id)
"""


def payout_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cycle_end: date = SETTLED_CYCLE.end,
    num_cycles: int = 3,
) -> DataFrame:
    """Settle the last `num_cycles` cycles and return the ledger with running totals and streaks."""
    cycles = [Cycle(cycle_end)]
    while len(cycles) < num_cycles:
        cycles.append(cycles[-1].previous)
    output = OutputFolder.at(spark, output_dir)
    settle_cycles(Warehouse(spark, source_dir), output, cycles)
    return settlement.build_payout_ledger(output.read(PAYOUTS))


_THREE_CYCLE_OUTCOMES = " UNION ALL ".join(
    f"SELECT {cycle_number} AS number, DATE '{end_date}' AS cycle_end, * "
    f"FROM {outcomes_sql(grades_sql(end_date), end_date, cycle_days)} WHERE paid"
    for cycle_number, end_date, cycle_days in [
        (1, "2023-11-15", 31),
        (2, "2023-12-15", 30),
        (3, "2024-01-15", 31),
    ]
)

PAYOUT_LEDGER_SQL = f"""
SELECT cycle_end, csp_id, track, paid_days, stake AS amount,
    (sum(stake) OVER history)::BIGINT AS paid_to_date,
    CASE WHEN lag(number, 2) OVER history = number - 2 THEN 3
        WHEN lag(number) OVER history = number - 1 THEN 2 ELSE 1 END AS streak
FROM ({_THREE_CYCLE_OUTCOMES})
WINDOW history AS (PARTITION BY csp_id ORDER BY number)
"""


def gate_sensitivity(
    spark: SparkSession,
    source_dir: str,
    cycle_end: date = SETTLED_CYCLE.end,
    lowest_target: int = 70,
    highest_target: int = 90,
) -> DataFrame:
    """Compute a cycle's total payouts per pass threshold, for final-days and full-cycle grading."""
    tables = Warehouse(spark, source_dir).read(*METRIC_SOURCES, "enrollments")
    targets = range(lowest_target, highest_target + 1)
    return settlement.gate_sensitivity(*tables, Cycle(cycle_end), targets)


GATE_SENSITIVITY_SQL = f"""
WITH outcomes AS (
    SELECT 'last_days' AS grading, * FROM {outcomes_sql()}
    UNION ALL
    SELECT 'whole_cycle', * FROM {outcomes_sql(grades_sql(optical_days=31, sla_days=31))}
), settings AS (
    SELECT *, unnest(['A', 'B', 'U']) AS track FROM (
        SELECT *, unnest(range(70, 91))::INT AS target
        FROM (SELECT unnest(['last_days', 'whole_cycle']) AS grading)
    )
)
SELECT s.*, count(stake) AS winners, coalesce(sum(stake), 0)::BIGINT AS total_amount
FROM settings s LEFT JOIN outcomes o ON o.grading = s.grading AND o.track = s.track
    AND enrolled AND total_n > 0 AND 100 * good_n >= target * total_n
GROUP BY ALL
"""


def grade_restatements(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Return providers whose grade changed after settlement, with the payout adjustment."""
    tables = Warehouse(spark, source_dir).read(*METRIC_SOURCES, "enrollments")
    return settlement.grade_restatements(*tables, Cycle(cycle_end))


def _as_of_settlement_cte(table: str, dedup_key: str) -> str:
    return f"""past_{table} AS (
        SELECT DISTINCT ON ({dedup_key}) * REPLACE (true AS is_active) FROM {table}
        WHERE synced_at::DATE <= DATE '2024-01-15' ORDER BY synced_at DESC
    )"""


GRADE_RESTATEMENTS_SQL = f"""
WITH {_as_of_settlement_cte("snapshots", "csp_id, snapshot_date")},
    {_as_of_settlement_cte("telemetry", "rollup_id")},
    {_as_of_settlement_cte("complaints", "complaint_id")}
SELECT csp_id, a.track AS track_then, a.good_n AS good_then, a.total_n AS total_then,
    b.track AS track_now, b.good_n AS good_now, b.total_n AS total_now,
    if(a.paid, a.stake, 0) AS amount_then, if(b.paid, b.stake, 0) AS amount_now,
    amount_now - amount_then AS adjustment
FROM {outcomes_sql(grades_sql(prefix="past_"))} a FULL JOIN {outcomes_sql()} b USING (csp_id)
WHERE NOT coalesce(a.track = b.track AND a.good_n = b.good_n AND a.total_n = b.total_n, false)
"""


def scorecard_surprises(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Find likely disputes: providers unpaid despite a green cycle-end band, or vice versa."""
    tables = Warehouse(spark, source_dir).read(*METRIC_SOURCES, "enrollments")
    return settlement.scorecard_surprises(*tables, Cycle(cycle_end))


SCORECARD_SURPRISES_SQL = f"""
WITH shown AS (
    SELECT DISTINCT ON (lower(i.csp_id)) lower(i.csp_id) AS csp_id,
        if(track = 'A', {sql.percent("ok_pings", "all_pings")}, {sql.percent("sla_ok", "sla_tot")})
            AS shown_pct
    FROM ({INPUTS_BACKFILL_SQL}) i WHERE as_of = DATE '2024-01-15' ORDER BY i.csp_id DESC
)
SELECT csp_id, track, shown_pct, {sql.band("shown_pct")} AS shown_band, pct AS graded_pct,
    CASE WHEN paid AND shown_band <> 'green' THEN 'paid_without_green'
        WHEN NOT paid AND shown_band = 'green' THEN 'green_but_unpaid' END AS surprise,
    stake
FROM {outcomes_sql()} JOIN shown USING (csp_id) WHERE enrolled AND surprise IS NOT NULL
"""
