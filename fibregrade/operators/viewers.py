"""Attribution of page opens to providers and campaign metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import urls
from fibregrade.functions.ids import normalize_id, normalize_requested_id, valid_id
from fibregrade.operators.ordered import OrderedGroups

# Campaign URL conventions: the provider ID query parameters in order of precedence, the preview
# parameter, the payout page, and the service campaign's site name.
ID_PARAMETERS = ("cspId", "cspid", "csp_id", "id")
PREVIEW_PARAMETER = "track"
PAYOUT_PAGE = "celebrate.html"
SERVICE_SITE_PATTERN = r"(?i)service[-_]?sla"


def _with_url_parts(page_opens: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return page_opens.withColumns(
        {
            "host": urls.url_host(url),
            "path": urls.url_path(url),
            "query": urls.url_query(url),
            "fragment": urls.url_fragment(url),
        }
    )


def _path_id() -> Column:
    """Return the lowercased last path segment if it is a well-formed provider ID, else null."""
    last_segment = normalize_id(urls.last_segment(F.col("path")))
    return F.when(valid_id(last_segment), last_segment)


def _with_viewer(parsed_opens: DataFrame) -> DataFrame:
    """Add `page`, `id_source`, `has_candidate` and `csp_id`.

    The first non-empty candidate is selected before validation, so an invalid ID in the query
    masks a valid one in the fragment. `has_candidate` distinguishes invalid IDs from missing ones.
    """
    query = F.col("query")
    fragment = F.col("fragment")
    is_payout = F.col("path").endswith(PAYOUT_PAGE)
    fragment_id = F.when(
        fragment.contains("="), urls.query_parameter(fragment, ID_PARAMETERS[0])
    )
    candidates = {
        "query": urls.query_parameter(query, *ID_PARAMETERS),
        "fragment": fragment_id.otherwise(fragment),
        "path": F.when(~is_payout, _path_id()),
        "injected": F.col("injected_id"),
    }
    candidate_cols = {source: F.col(f"id_in_{source}") for source in candidates}
    sources = [
        F.when(raw_id != "", source) for source, raw_id in candidate_cols.items()
    ]
    selected_id = F.coalesce(
        *[F.when(raw_id != "", raw_id) for raw_id in candidate_cols.values()]
    )
    requested_id = F.col("requested")
    return (
        parsed_opens.withColumns(
            {f"id_in_{source}": expr for source, expr in candidates.items()}
        )
        .withColumn("requested", normalize_requested_id(selected_id))
        .withColumns(
            {
                "page": F.when(is_payout, "payout").otherwise("scorecard"),
                "id_source": F.coalesce(*sources, F.lit("none")),
                "has_candidate": F.coalesce(requested_id != "", F.lit(False)),
                "csp_id": F.when(valid_id(requested_id), requested_id),
            }
        )
    )


def _with_campaign(parsed_opens: DataFrame) -> DataFrame:
    """Add `shown_track` and `decided_by`. A preview parameter overrides the site's metric."""
    preview = F.col("preview")
    is_service_site = F.col("on_service_site")
    is_preview = preview.isin("A", "B")
    shown_track = F.when(is_preview, preview).when(is_service_site, "B").otherwise("A")
    decided_by = (
        F.when(is_preview, "parameter")
        .when(is_service_site, "site")
        .otherwise("default")
    )
    return parsed_opens.withColumns(
        {
            "preview": urls.query_parameter(F.col("query"), PREVIEW_PARAMETER),
            "on_service_site": F.concat("path", "host").rlike(SERVICE_SITE_PATTERN),
        }
    ).withColumns({"shown_track": shown_track, "decided_by": decided_by})


def enrich_page_opens(page_opens: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per `open_id` with its viewer, campaign and any `extra_cols`.

    URLs are parsed before deduplication to avoid shuffling long URL strings.
    """
    viewer_cols = ("page", "id_source", "has_candidate", "csp_id")
    return (
        _with_campaign(_with_viewer(_with_url_parts(page_opens)))
        .select(
            "open_id",
            "ts",
            "session_id",
            *viewer_cols,
            "shown_track",
            "decided_by",
            *extra_cols,
        )
        .dropDuplicates(["open_id"])
    )


def is_scorecard() -> Column:
    """Check whether an enriched page open is for the scorecard rather than the payout page."""
    return F.col("page") == "scorecard"


def resolve_viewers(page_opens: DataFrame) -> DataFrame:
    """Return each page open's provider ID and its source (a URL component or the host app)."""
    return enrich_page_opens(page_opens).select(
        "open_id", "page", "id_source", "csp_id"
    )


def resolve_campaign(page_opens: DataFrame) -> DataFrame:
    """Return the track shown for each page open and the rule that selected it."""
    return enrich_page_opens(page_opens).select("open_id", "shown_track", "decided_by")


def path_redirects(page_opens: DataFrame) -> DataFrame:
    """Map URLs whose path ends in a provider ID to their canonical query-string form."""
    segments = urls.path_segments(F.col("path"))
    parents = F.slice(segments, 1, F.array_size(segments) - 1)
    id_query = F.concat(F.lit(f"?{ID_PARAMETERS[0]}="), "csp_id")
    return (
        _with_url_parts(page_opens)
        .withColumn("csp_id", _path_id())
        .filter(F.col("csp_id").isNotNull())
        .select(
            "open_id",
            "csp_id",
            F.concat_ws("/", F.lit(""), parents, id_query).alias("redirect_to"),
        )
        .distinct()
    )


def session_viewers(page_opens: DataFrame, *extra_cols: str) -> DataFrame:
    """Forward-fill provider IDs within each browser session, matching the frontend's behaviour.

    The scorecard stores any candidate ID, so an invalid one clears the session's ID. The payout
    page only stores valid IDs. Sessions are processed in slices to support any session length.
    `extra_cols` are passed through from `enrich_page_opens`.
    """
    overwrites_id = is_scorecard() & F.col("has_candidate")
    opens = enrich_page_opens(page_opens).select(
        "open_id",
        "ts",
        "session_id",
        F.when(F.col("session_id").isNull(), F.col("open_id")).alias("lone_open"),
        F.coalesce("csp_id", F.when(overwrites_id, "")).alias("own_id"),
        *extra_cols,
    )
    sessions = OrderedGroups.of(
        opens, ["session_id", "lone_open"], [F.asc_nulls_last("ts"), "open_id"]
    ).with_preceding(lasts={"remembered": F.col("own_id")})

    viewer_id = F.nullif(F.coalesce("own_id", "remembered"), F.lit(""))
    is_forward_filled = F.col("own_id").isNull() & viewer_id.isNotNull()
    return sessions.rows.select(
        "open_id",
        viewer_id.alias("csp_id"),
        is_forward_filled.alias("recalled"),
        *extra_cols,
    )
