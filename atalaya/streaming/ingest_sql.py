"""DuckDB SQL equivalents of the final results of :mod:`ingest`, except those that require HTML decoding."""

from atalaya.plans.common_sql import WORD_CHARS, trim_whitespace, to_utc

INGEST_REDDIT_SQL = f"""
SELECT fetch_id, comment_id, coalesce(comment_id, 'reddit_' || md5(fetch_id::varchar)) AS post_id, body AS text,
    'reddit' AS source, coalesce(author, 'unknown') AS author, 'es' AS lang, {to_utc("fetched_at")} AS sent_at,
    coalesce(subreddit, '') AS subreddit, coalesce(permalink, '') AS permalink, coalesce(parent_id, '') AS parent_id,
    coalesce(created_utc, 0) AS created_utc, coalesce(score, 0) AS score
FROM (SELECT DISTINCT * FROM reddit_comments)
WHERE length({trim_whitespace("body")}) >= 10
QUALIFY coalesce(comment_id, '') = '' OR fetch_id = min(fetch_id) OVER (PARTITION BY comment_id)
"""

_MESSAGE = rf"^:([{WORD_CHARS}]+)![{WORD_CHARS}]+@[{WORD_CHARS}.]+ PRIVMSG #([{WORD_CHARS}]+) :([^\n]*)"

INGEST_CHAT_SQL = f"""
SELECT line_id, 'twitch_' || md5(line_id::varchar) AS post_id, parts.author AS author, parts.channel AS channel,
    {trim_whitespace("parts.message")} AS text, 'twitch' AS source, 'es' AS lang, {to_utc("received_at")} AS sent_at
FROM (SELECT *, regexp_extract(line, '{_MESSAGE}', ['author', 'channel', 'message']) AS parts FROM chat_lines)
WHERE length(text) >= 2
"""

STREAM_DEDUP_POSTS_SQL = f"""
SELECT msg_id, post_id, source, author, text, {to_utc("received_at")} AS received_at
FROM raw_posts
QUALIFY coalesce(post_id, '') = '' OR msg_id = min(msg_id) OVER (PARTITION BY post_id)
"""
