"""Plans for viewer resolution, page view events and campaign performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs.events import emit_events, events
from fibregrade.jobs.settle import compute_cycle_settlement
from fibregrade.operators import (
    campaigns,
    metrics,
    page_figures,
    records,
    settlement,
    viewers,
)
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE, SETTLED_CYCLE
from fibregrade.plans.reports import SCORED_RECORDS
from fibregrade.plans.scorecards import CAMPAIGN_SCORECARDS_SQL
from fibregrade.plans.settlement import CYCLE_PAYOUTS_SQL, outcomes_sql
from fibregrade.rules import Cycle
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse


def _substring_after(text: str, delimiter: str) -> str:
    return f"if(contains({text}, '{delimiter}'), {text}[strpos({text}, '{delimiter}') + 1:], '')"


def _query_parameter(query: str, name: str) -> str:
    """Build SQL that extracts and URL-decodes a query parameter.

    An undecodable value is returned unchanged, since it cannot be a valid id or track anyway.
    """
    pair = f"[p FOR p IN string_split({query}, '&') IF split_part(p, '=', 1) = '{name}'][1]"
    value = f"replace({pair}[{len(name) + 2}:], '+', ' ')"
    return f"nullif(coalesce(try(url_decode({value})), {value}), '')"


# Deduplicated page opens with their URL components and highest-priority id candidate.
PARSED_URLS = f"""(
    WITH halves AS (
        SELECT DISTINCT *, split_part(coalesce(url, ''), '#', 1) AS head,
            {_substring_after("url", "#")} AS fragment
        FROM page_opens
    ), parts AS (
        SELECT *, {_substring_after("head", "?")} AS query, split_part(head, '?', 1) AS rest,
            regexp_extract(rest, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*') AS origin,
            rest[length(origin) + 1:] AS path,
            [s FOR s IN string_split(rest[length(origin) + 1:], '/') IF s <> ''] AS segments
        FROM halves
    ), candidates AS (
        SELECT *, if(ends_with(path, 'celebrate.html'), 'payout', 'scorecard') AS page,
            coalesce({", ".join(_query_parameter("query", name) for name in viewers.ID_PARAMETERS)})
                AS in_query,
            if(contains(fragment, '='), {_query_parameter("fragment", "cspId")}, nullif(fragment, ''))
                AS in_fragment,
            if({sql.is_valid_id("lower(segments[-1])")}, lower(segments[-1]), NULL) AS path_id,
            if(page = 'scorecard', path_id, NULL) AS in_path
        FROM parts
    )
    SELECT *, lower({sql.strip_whitespace("coalesce(in_query, in_fragment, in_path, injected_id, '')")})
        AS candidate
    FROM candidates
)"""


def resolve_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each page open's provider from the URL query, fragment or path, or the host app."""
    return viewers.resolve_viewers(Warehouse(spark, source_dir)["page_opens"])


RESOLVE_VIEWERS_SQL = f"""
SELECT open_id, page,
    CASE WHEN in_query <> '' THEN 'query' WHEN in_fragment <> '' THEN 'fragment'
        WHEN in_path <> '' THEN 'path' WHEN injected_id <> '' THEN 'injected' ELSE 'none'
    END AS id_source,
    if({sql.is_valid_id("candidate")}, candidate, NULL) AS csp_id
FROM {PARSED_URLS}
"""


def resolve_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the campaign shown on each page open from the preview parameter or the site."""
    return viewers.resolve_campaign(Warehouse(spark, source_dir)["page_opens"])


RESOLVE_CAMPAIGN_SQL = f"""
SELECT open_id,
    CASE WHEN preview IN ('A', 'B') THEN preview WHEN service THEN 'B' ELSE 'A' END AS shown_track,
    CASE WHEN preview IN ('A', 'B') THEN 'parameter' WHEN service THEN 'site' ELSE 'default' END
        AS decided_by
FROM (
    SELECT open_id, {_query_parameter("query", "track")} AS preview,
        regexp_matches(lower(path || split_part(origin, '://', 2)), 'service[-_]?sla') AS service
    FROM {PARSED_URLS}
)
"""

# Deduplicated page opens with their timestamp, viewer and campaign.
OPENS = f"""(
    SELECT * FROM (SELECT DISTINCT open_id, ts FROM page_opens)
    JOIN ({RESOLVE_VIEWERS_SQL}) USING (open_id) JOIN ({RESOLVE_CAMPAIGN_SQL}) USING (open_id)
)"""


def path_redirects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the canonical query-string redirect for each URL whose path ends in a provider id."""
    return viewers.path_redirects(Warehouse(spark, source_dir)["page_opens"])


PATH_REDIRECTS_SQL = f"""
SELECT open_id, path_id AS csp_id,
    '/' || array_to_string(list_append(segments[:-2], '?cspId=' || path_id), '/') AS redirect_to
FROM {PARSED_URLS} WHERE path_id IS NOT NULL
"""


def session_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each page open's viewer, forward-filling missing ids within the session."""
    return viewers.session_viewers(Warehouse(spark, source_dir)["page_opens"])


SESSION_VIEWERS_SQL = f"""
WITH offered AS (
    SELECT *, if(page = 'scorecard' OR {sql.is_valid_id("candidate")}, nullif(candidate, ''), NULL)
        AS own
    FROM {PARSED_URLS}
), recalled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (
        PARTITION BY session_id, if(session_id IS NULL, open_id, 0) ORDER BY ts NULLS LAST, open_id
    ) AS used
    FROM offered
)
SELECT open_id, if({sql.is_valid_id("used")}, used, NULL) AS csp_id,
    csp_id IS NOT NULL AND own IS NULL AS recalled
FROM recalled
"""


def _known_providers(tables: Warehouse, as_of: date) -> DataFrame:
    return records.build_provider_directory(
        metrics.build_provider_status(tables["snapshots"], as_of)
    )


def lookup_providers(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the snapshot lookup status of each scorecard request: found, not ready or no id."""
    tables = Warehouse(spark, source_dir)
    return campaigns.lookup_providers(
        tables["page_opens"], _known_providers(tables, as_of)
    )


LOOKUP_PROVIDERS_SQL = f"""
SELECT open_id, csp_id,
    CASE WHEN csp_id IS NULL THEN 'no_id' WHEN track IS NULL THEN 'not_ready' ELSE 'found' END
        AS status,
    track, conns
FROM ({RESOLVE_VIEWERS_SQL}) LEFT JOIN {SCORED_RECORDS} USING (csp_id) WHERE page = 'scorecard'
"""


def event_names(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    """Derive event names per provider and page from the `as_of` snapshot and previous payouts."""
    tables = Warehouse(spark, source_dir)
    cycle = Cycle.holding(as_of).previous
    inputs, grades = page_figures.compute_inputs_and_grades(
        *tables.read(*METRIC_SOURCES), as_of, cycle
    )
    payouts = settlement.get_cycle_payouts(
        settlement.settle(grades, tables["enrollments"], cycle)
    )
    return campaigns.event_names(records.build_provider_records(inputs), payouts)


def view_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish an analytics event for every page open that showed a scorecard or a payout."""
    output = OutputFolder.at(spark, output_dir)
    page_opens = Warehouse(spark, source_dir)["page_opens"]
    emit_events(output, page_opens, event_names(spark, source_dir, as_of))
    return events(output.current())


VIEW_EVENTS_SQL = f"""
SELECT open_id, ts, csp_id, concat_ws('_', 'View', shown_track, band) AS event_name
FROM {OPENS} JOIN ({CAMPAIGN_SCORECARDS_SQL}) USING (csp_id)
WHERE page = 'scorecard' AND site_track = shown_track
UNION ALL
SELECT open_id, ts, csp_id, if(track = 'A', 'Celebrate_A', 'Celebrate_B')
FROM {OPENS} JOIN ({CYCLE_PAYOUTS_SQL}) USING (csp_id) WHERE page = 'payout'
"""


def campaign_mismatch(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find providers who were shown a metric that does not determine their bonus."""
    tables = Warehouse(spark, source_dir)
    return campaigns.campaign_mismatch(
        tables["page_opens"], _known_providers(tables, as_of)
    )


CAMPAIGN_MISMATCH_SQL = f"""
SELECT csp_id, due_track, count(*) AS opens, count(*) FILTER (wrong) AS wrong_opens,
    min(ts) FILTER (wrong) AS first_wrong, max(ts) FILTER (wrong) AS last_wrong
FROM (
    SELECT *, if(track = 'A', 'A', 'B') AS due_track, shown_track <> due_track AS wrong
    FROM {OPENS} JOIN {SCORED_RECORDS} USING (csp_id)
    WHERE page = 'scorecard' AND decided_by <> 'parameter'
)
GROUP BY csp_id, due_track HAVING bool_or(wrong)
"""


def campaign_funnel(
    spark: SparkSession, source_dir: str, cycle_end: date = SETTLED_CYCLE.end
) -> DataFrame:
    """Build a cycle's funnel per track: enrolled, viewed scorecard, paid, viewed payout page."""
    tables = Warehouse(spark, source_dir)
    cycle = Cycle(cycle_end)
    return campaigns.campaign_funnel(
        compute_cycle_settlement(tables, cycle), tables["page_opens"], cycle
    )


CAMPAIGN_FUNNEL_SQL = f"""
WITH opens AS MATERIALIZED {OPENS}, providers AS (
    SELECT *, enrolled AND EXISTS (
        SELECT 1 FROM opens o WHERE o.csp_id = p.csp_id AND page = 'scorecard'
            AND ts::DATE BETWEEN greatest(DATE '2023-12-16', opt_in_date) AND DATE '2024-01-15'
    ) AS looked, EXISTS (
        SELECT 1 FROM opens o
        WHERE o.csp_id = p.csp_id AND page = 'payout' AND ts::DATE > DATE '2024-01-15'
    ) AS saw_payout
    FROM {outcomes_sql()} p
)
SELECT track, count(csp_id) AS graded, count(*) FILTER (p.enrolled) AS enrolled,
    count(*) FILTER (looked) AS viewed, count(*) FILTER (looked AND p.paid) AS paid,
    count(*) FILTER (looked AND p.paid AND saw_payout) AS celebrated,
    count(*) FILTER (p.paid AND NOT looked) AS paid_unseen
FROM (SELECT unnest(['A', 'B', 'U']) AS track) LEFT JOIN providers p USING (track)
GROUP BY track
"""


def campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct providers reached per cycle by each campaign and by both."""
    return campaigns.campaign_reach(Warehouse(spark, source_dir)["page_opens"])


def cycle_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cycle, days remaining and cycle label for each business date with page opens."""
    return campaigns.cycle_calendar(Warehouse(spark, source_dir)["page_opens"])


CYCLE_CALENDAR_SQL = f"""
WITH dated AS (
    SELECT (received_utc + INTERVAL 330 MINUTES)::DATE AS business_date,
        count(DISTINCT open_id) AS opens
    FROM page_opens GROUP BY 1
), cycles AS (
    SELECT *, ({sql.cycle_end("business_date")} - INTERVAL 1 MONTH)::DATE + 1 AS cycle_start,
        {sql.cycle_end("business_date")} AS cycle_end
    FROM dated
)
SELECT *, (cycle_end - business_date)::INT AS days_left,
    days_left <= 5 AS in_window_a, days_left <= 15 AS in_window_b,
    {sql.format_day_month("cycle_start")} || ' से ' || {sql.format_day_month("cycle_end")} || ' तक'
        AS cycle_label
FROM cycles
"""
