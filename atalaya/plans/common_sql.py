"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Those queries favour clarity over scalability: they work term by term, use a single window per
group, and round with integer arithmetic. Timestamps are timezone-naive and in UTC.
"""

WORD_CHARS = r"\p{L}\p{N}_"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

SOURCE_OR_UNKNOWN = "coalesce(nullif(source, ''), 'unknown')"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero."""
    scale = 10**digits
    scaled_ratio = f"(2 * {scale} * abs(({numerator})::hugeint) + ({denominator})) // nullif(2 * ({denominator})::hugeint, 0)"
    return f"(sign({numerator}) * ({scaled_ratio}) / {scale})"


def to_millionths(value: str) -> str:
    return f"round(({value}) * 1000000)::hugeint"


def rounded_mean(value: str, digits: int) -> str:
    return rounded_ratio(
        f"sum({to_millionths(value)})", f"1000000 * count({value})", digits
    )


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp(text: str) -> str:
    zone_pattern = r"(Z|[+-]\d\d:\d\d)"
    is_valid = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?{zone_pattern}?')"
    with_zone = f"CASE WHEN regexp_matches({text}, '{zone_pattern}$') THEN {text} ELSE {text} || 'Z' END"
    return f"(CASE WHEN {is_valid} AND {text} NOT LIKE '0000%' THEN {to_utc(f'try_cast({with_zone} AS timestamptz)')} END)"


def to_epoch_millis(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 1000)::bigint"


def period(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the period containing the timestamp, in epoch seconds."""
    return f"(floor(epoch_us({timestamp}) / {seconds * 1_000_000})::bigint * {seconds})"


def from_epoch_seconds(epoch_seconds: str) -> str:
    return f"make_timestamp((({epoch_seconds}) * 1000000)::bigint)"


def latency(sent_at: str) -> str:
    return f"coalesce({to_epoch_millis('received_at')} - {to_epoch_millis(parse_timestamp(sent_at))}, 0)"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def json_object(text: str) -> str:
    """Return SQL for the text if it is a JSON object, else null. Rejects trailing commas, which DuckDB allows."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict = rf"NOT regexp_matches({without_strings}, ',\s*[}}\]]')"
    return (
        f"(CASE WHEN try(json_type({text})) = 'OBJECT' AND {is_strict} THEN {text} END)"
    )


def json_field(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


HATE_COUNT = f"{count_where('is_hate_speech')} AS hate_count"
TERRUCO_COUNT = f"{count_where('is_terruco')} AS terruco_count"
IS_DISCRIMINATORY = "len(discrimination_types) > 0"
IS_POLARIZED = "political_classification.polarization_index > 0.3"

# The first record of each post in the classified log, with its processing time as "processed".
POSTS = f"""(
    SELECT *, {parse_timestamp("processed_at")} AS processed FROM classified_posts
    WHERE record_id IN (SELECT min(record_id) FROM classified_posts WHERE post_id IS NOT NULL GROUP BY post_id))"""

# Every record of the classified log that has a valid processing time.
TIMED_RECORDS = f"""(
    FROM (SELECT *, {parse_timestamp("processed_at")} AS processed FROM classified_posts) WHERE processed IS NOT NULL)"""

# The raw messages, with the payload as "post" if it is a valid JSON object.
MESSAGES = f"(SELECT *, {json_object('payload')} AS post FROM raw_messages)"
