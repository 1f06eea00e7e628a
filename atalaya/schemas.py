"""DDL schemas for the input tables and the JSON records exchanged between jobs."""

POST_METADATA = "likes int, retweets int, subreddit string, gold_label string, hashtag string, channel string"

# The JSON payload of the raw topics.
POST = f"""
    post_id string, original_id string, text string, source string, origin string, author string,
    timestamp string, lang string, metadata struct<{POST_METADATA}>"""

# The message envelope shared by all topics. message_id defines the log order.
MESSAGE = "message_id bigint, topic string, partition_no int, msg_key string, payload string, received_at timestamp"

VERDICTS = """
    is_hate_speech boolean, hate_words array<string>, is_terruco boolean, terruco_matches array<string>,
    sentiment struct<score double, label string>,
    political_classification struct<
        label string, scores struct<izquierda bigint, derecha bigint>, polarization_index double>,
    discrimination_types array<string>, toxicity_score double, needs_review boolean"""

_CLASSIFIED = f"""
    post_id string, source string, origin string, author string, text string, text_preview string, {VERDICTS}"""

# A classified post as JSON, in the classified topic and in the archive.
CLASSIFIED_RECORD = (
    f"{_CLASSIFIED}, timestamp string, processed_at string, latency_ms double"
)

# A classified post as a log row. record_id defines the log order.
CLASSIFIED_POST = f"record_id bigint, {_CLASSIFIED}, sent_at string, processed_at string, latency_ms double"

LEXICON = "entry_id bigint, kind string, label string, term string"

TABLES = {
    "raw_posts": f"""
        msg_id bigint, received_at timestamp, post_id string, original_id string, text string, author string,
        source string, origin string, lang string, sent_at string, metadata struct<{POST_METADATA}>""",
    "raw_messages": MESSAGE,
    "classified_posts": CLASSIFIED_POST,
    "archive_lines": "line_id bigint, file_path string, line string",
    "corpus_lines": "line_id bigint, file_name string, line string",
    "annotated_lines": "line_id bigint, line string",
    "chat_lines": "line_id bigint, received_at timestamp, line string",
    "dataset_rows": """
        row_id bigint, dataset string, split_name string, text string, headline string, summary string,
        test_case string, label string, label_name string, label_gold string""",
    "dataset_specs": """
        spec_id bigint, dataset string, split_name string, text_column string, source string, label_column string""",
    "reddit_comments": """
        fetch_id bigint, fetched_at timestamp, queried_subreddit string, search_term string, comment_id string,
        body string, author string, subreddit string, created_utc bigint, score int, permalink string,
        parent_id string""",
    "mastodon_statuses": """
        fetch_id bigint, fetched_at timestamp, hashtag string, status_id string, content string, lang string,
        url string, favourites_count int, reblogs_count int, created_at string, account struct<username string>""",
    "lexicon": LEXICON,
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
}
