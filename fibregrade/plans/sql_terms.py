"""SQL fragments shared by the plans' DuckDB queries.

Each function takes SQL expression strings and returns a new one. Thresholds are hardcoded
rather than read from `Rules`, so that the queries remain an independent check.
"""

SERVICE_ROWS = (
    "(SELECT * FROM complaints WHERE is_active AND primary_class = 'SERVICE_ISSUE')"
)

# Deduplicate to each complaint's latest active version, then filter to service complaints.
SERVICE_COMPLAINTS = """(
    SELECT * FROM (
        SELECT DISTINCT ON (complaint_id) * FROM complaints WHERE is_active ORDER BY synced_at DESC
    ) WHERE primary_class = 'SERVICE_ISSUE'
)"""

CONNECTION_DEVICES = """(
    SELECT DISTINCT ON (connection_id) connection_id, device_id
    FROM connections WHERE is_active ORDER BY synced_at DESC
)"""

READINGS = """(
    SELECT * FROM device_pings
    WHERE device_id IS NOT NULL AND date_ist IS NOT NULL AND optical_avg IS NOT NULL
)"""

TIMESTAMPED_READINGS = f"""(
    SELECT *, date_ist::TIMESTAMP + to_hours(hour_ist) AS taken_at
    FROM {READINGS} WHERE hour_ist BETWEEN 0 AND 23
)"""


def track(baseline: str) -> str:
    return f"CASE WHEN {baseline} < 75 THEN 'A' WHEN {baseline} >= 75 THEN 'B' ELSE 'U' END"


def band(score: str) -> str:
    return (
        f"CASE WHEN {score} >= 80 THEN 'green' WHEN {score} >= 75 THEN 'amber' "
        f"WHEN {score} < 75 THEN 'red' ELSE 'idle' END"
    )


def percent(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE * 100)"


def is_valid_id(text: str) -> str:
    return f"regexp_full_match({text}, '[a-z][a-z0-9]{{4,9}}')"


def strip_whitespace(text: str) -> str:
    whitespace_pattern = r"[\pZ\x{09}-\x{0D}\x{FEFF}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def days(start_date: str, end_date: str, alias: str) -> str:
    """Build a date spine subquery from `start_date` to `end_date`, inclusive."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS {alias})"


def cycle_end(day: str) -> str:
    return f"(make_date(year({day}), month({day}), 15) + to_months((day({day}) > 15)::INT))::DATE"


def format_day_month(day: str) -> str:
    month_names = (
        "जनवरी फ़रवरी मार्च अप्रैल मई जून जुलाई अगस्त सितंबर अक्टूबर नवंबर दिसंबर"
    )
    return f"(day({day}) || ' ' || split_part('{month_names}', ' ', month({day})))"


def format_indian_number(number: str) -> str:
    """Format `number` with Indian digit grouping: the rightmost three digits, then pairs."""
    digits = f"reverse(abs({number})::VARCHAR)"
    groups = f"list_prepend({digits}[:3], regexp_extract_all({digits}[4:], '..?'))"
    formatted = f"if({number} < 0, '-', '') || reverse(array_to_string({groups}, ','))"
    return f"CASE WHEN {number} IS NOT NULL THEN {formatted} END"


def report_link(csp_id: str, use_optical_site: str) -> str:
    encoded_id = (
        f"array_to_string([if(contains('!*''()', c), c, url_encode(c)) "
        f"FOR c IN string_split({csp_id}, '')], '')"
    )
    site = f"if({use_optical_site}, 'optical-power', 'service-sla')"
    return (
        f"('https://app.example/' || {site} || '/settle.html?cspId=' || {encoded_id})"
    )


def json_object_or_null(text: str) -> str:
    """Build an expression returning `text` if it is a JSON object with unique keys, else NULL."""
    keys = f"json_keys({text})"
    return (
        f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' "
        f"AND len({keys}) = list_unique({keys}) THEN {text} END END"
    )


def locality(document: str) -> str:
    return f"nullif(trim(string_split({document} ->> 'address', ',')[2], ' '), '')"
