"""Normalise polling and chat logs from the live platforms to a common post schema.

Each function takes a batch or streaming DataFrame and returns its valid rows with the columns in
``posts.POST_FIELDS`` plus two more: ``sequence``, the row's position in its log, and ``identity``,
the deduplication key, which is null for rows that are always sent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, regexp_extract

from atalaya.functions.text import (
    WORD_CHARACTERS,
    html_to_text,
    null_to_empty,
    trim_whitespace,
)
from atalaya.operators.layout import with_pushdown_barrier

MIN_POST_LENGTH = 10
MIN_CHAT_LENGTH = 2
# Statuses with a missing or undetermined language are assumed to be Spanish.
STATUS_LANGUAGES = ("es", "und", "")

# Platform-specific metadata fields. Each platform populates its own and leaves the rest null.
_METADATA_TYPES = {
    "hashtag": "string",
    "url": "string",
    "created_at": "string",
    "favourites": "int",
    "reblogs": "int",
    "subreddit": "string",
    "permalink": "string",
    "parent_id": "string",
    "created_utc": "bigint",
    "score": "int",
    "channel": "string",
}

PLATFORM_POST = f"""
    post_id string, original_id string, text string, source string, origin string, author string,
    timestamp timestamp, lang string,
    metadata struct<{", ".join(f"{name} {data_type}" for name, data_type in _METADATA_TYPES.items())}>"""

_WORD = f"[{WORD_CHARACTERS}]++"
# ":user!user@host PRIVMSG #channel :text"
_CHAT_MESSAGE_PATTERN = (
    rf"\A:({_WORD})!{_WORD}@[{WORD_CHARACTERS}.]++ PRIVMSG #({_WORD}) :([^\n]*+)"
)


def _to_platform_posts(
    df: DataFrame,
    source: str,
    *,
    sequence: str,
    identity: str,
    post_id: str,
    original_id: str,
    author: str,
    timestamp: str,
    lang: str = "'es'",
    metadata: dict[str, str],
) -> DataFrame:
    fields = (
        f"CAST({metadata.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _METADATA_TYPES.items()
    )
    return df.selectExpr(
        f"{sequence} AS sequence",
        f"concat('{source}/', {identity}) AS identity",
        f"{post_id} AS post_id",
        f"string({original_id}) AS original_id",
        "text",
        f"'{source}' AS source",
        "string(NULL) AS origin",
        f"coalesce({author}, 'unknown') AS author",
        f"{timestamp} AS timestamp",
        f"{lang} AS lang",
        f"struct({', '.join(fields)}) AS metadata",
    )


def mastodon_posts(statuses: DataFrame) -> DataFrame:
    """Convert Spanish statuses from HTML to plain-text posts, dropping those with no ID or too little text."""
    spanish_df = statuses.filter(
        (col("status_id") != "") & null_to_empty("lang").isin(*STATUS_LANGUAGES)
    )
    return _to_platform_posts(
        with_pushdown_barrier(spanish_df, "text", html_to_text("content")).filter(
            f"length(text) >= {MIN_POST_LENGTH}"
        ),
        "mastodon",
        sequence="fetch_id",
        identity="status_id",
        post_id="concat('mstdn_', status_id)",
        original_id="status_id",
        author="account.username",
        timestamp="fetched_at",
        lang="coalesce(nullif(lang, ''), 'es')",
        metadata={
            "hashtag": "coalesce(hashtag, '')",
            "url": "coalesce(url, '')",
            "created_at": "coalesce(created_at, '')",
            "favourites": "coalesce(favourites_count, 0)",
            "reblogs": "coalesce(reblogs_count, 0)",
        },
    )


def reddit_posts(comments: DataFrame) -> DataFrame:
    """Convert comments to posts. The minimum length filter also drops deleted comments.

    A comment without an ID can't be deduplicated across searches, so it is keyed by its fetch ID.
    """
    return _to_platform_posts(
        comments.filter(
            length(trim_whitespace("body")) >= MIN_POST_LENGTH
        ).withColumnRenamed("body", "text"),
        "reddit",
        sequence="fetch_id",
        identity="IF(comment_id != '', concat('comment/', comment_id), concat('fetch/', string(fetch_id)))",
        post_id="coalesce(comment_id, concat('reddit_', md5(string(fetch_id))))",
        original_id="comment_id",
        author="author",
        timestamp="fetched_at",
        metadata={
            "subreddit": "coalesce(subreddit, '')",
            "permalink": "coalesce(permalink, '')",
            "parent_id": "coalesce(parent_id, '')",
            "created_utc": "coalesce(created_utc, 0)",
            "score": "coalesce(score, 0)",
        },
    )


def chat_posts(lines: DataFrame) -> DataFrame:
    """Parse channel messages from raw IRC lines, dropping PING, JOIN and other commands."""
    messages = with_pushdown_barrier(
        lines, "text", trim_whitespace(regexp_extract("line", _CHAT_MESSAGE_PATTERN, 3))
    )
    # In a matching line, the author and channel can be extracted using fixed delimiters.
    return _to_platform_posts(
        messages.filter(f"length(text) >= {MIN_CHAT_LENGTH}"),
        "twitch",
        sequence="line_id",
        identity="NULL",
        post_id="concat('twitch_', md5(string(line_id)))",
        original_id="NULL",
        author="substr(substring_index(line, '!', 1), 2)",
        timestamp="received_at",
        metadata={"channel": "substring_index(substring_index(line, ' ', 3), '#', -1)"},
    )
