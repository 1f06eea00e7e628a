"""DuckDB SQL equivalent of the raw message parsing in :mod:`messages`."""

from atalaya.plans.common_sql import MESSAGES, json_field, trim_whitespace

PARSE_RAW_MESSAGES_SQL = f"""
SELECT message_id,
    CASE WHEN post IS NOT NULL THEN 'ok' WHEN {trim_whitespace("coalesce(payload, '')")} = '' THEN 'empty'
         ELSE 'malformed' END AS status,
    {", ".join(f"{json_field('post', name)} AS {name}" for name in ("post_id", "text", "source", "origin", "author"))},
    {json_field("post", "timestamp")} AS sent_at,
    CASE WHEN json_type(post, '$.metadata.likes') IN ('BIGINT', 'UBIGINT')
         THEN try_cast({json_field("post", "metadata.likes")} AS int) END AS likes,
    {json_field("post", "metadata.gold_label")} AS gold_label,
    CASE WHEN status = 'malformed' THEN payload END AS bad_payload
FROM {MESSAGES}
"""
