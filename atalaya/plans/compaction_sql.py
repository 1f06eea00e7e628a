"""DuckDB SQL for the daily summary of the compacted history."""

from atalaya.plans.common_sql import (
    count_where,
    json_field,
    parse_timestamp,
    json_object,
)

HISTORY_SUMMARY_SQL = f"""
SELECT processed::date AS archive_date, count(*) AS records, count(DISTINCT post_id) AS distinct_posts,
    count(DISTINCT file_path) AS source_files,
    {count_where(json_field("post", "is_hate_speech") + " = 'true'")} AS hate_count,
    min(processed) AS first_processed, max(processed) AS last_processed
FROM (SELECT *, {json_field("post", "post_id")} AS post_id, {parse_timestamp(json_field("post", "processed_at"))} AS processed
      FROM (SELECT file_path, {json_object("line")} AS post FROM archive_lines))
WHERE post_id IS NOT NULL AND file_path LIKE '%.json' AND file_path NOT LIKE '%.inprogress%'
GROUP BY ALL
"""
