"""Ingest posts from the live platforms' poll and chat logs, publishing each post once."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, from_json, inline

from atalaya.functions.text import empty_to_null
from atalaya.functions.times import utc_date
from atalaya.functions.verdicts import detection_count_aggs
from atalaya.operators.classify import classify
from atalaya.operators.matching import Lexicon
from atalaya.schemas import VERDICTS
from atalaya.sources.platforms import (
    PLATFORM_POST,
    chat_posts,
    mastodon_posts,
    reddit_posts,
)
from atalaya.sources.posts import post_payload, raw_topic
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import RAW_COMMENTS, RAW_TWEETS, as_messages
from atalaya.streaming.first_seen import FirstSeenJob, filter_first_occurrences
from atalaya.streaming.job import StreamJob, Workspace


def _to_post_messages(posts: DataFrame, key: Column | None) -> DataFrame:
    return as_messages(
        posts,
        raw_topic(),
        key=key,
        payload=post_payload(),
        sequence=col("sequence"),
        sent_at=col("timestamp"),
    )


class PollIngestion(FirstSeenJob):
    """Publishes the first occurrence of each polled post to its raw topic, keyed by post id."""

    def __init__(self, workspace: Workspace, platform: str):
        super().__init__(workspace)
        self.name = f"ingest_{platform}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.topics.publish(
            _to_post_messages(
                filter_first_occurrences(batch), empty_to_null("post_id")
            ),
            self.batch_name(batch_id),
        )


class ChatIngestion(StreamJob):
    """Publishes every chat message to its raw topic, without a message key."""

    name = "ingest_chat"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.topics.publish(
            _to_post_messages(batch, key=None), self.batch_name(batch_id)
        )


class PostDeduplication(FirstSeenJob):
    """Appends raw posts to ``unique_posts``, dropping duplicates from producer retries and re-sent posts."""

    name = "dedup_posts"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.posts = workspace.log(
            "unique_posts",
            "msg_id bigint, post_id string, source string, author string, text string, received_at timestamp",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        post_cols = "post_id", "source", "author", "text", "received_at"
        return super().transform(
            stream.selectExpr(
                "msg_id AS sequence", "nullif(post_id, '') AS identity", *post_cols
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        posts = (
            filter_first_occurrences(batch)
            .drop("identity")
            .withColumnRenamed("sequence", "msg_id")
        )
        self.posts.append(posts, self.batch_name(batch_id))


class LiveVerdicts(FirstSeenJob):
    """Classifies new posts from all platforms and appends them, with their metadata, to ``live_verdicts``."""

    name = "live_verdicts"

    def __init__(self, workspace: Workspace, lexicon: Lexicon):
        super().__init__(workspace)
        self.lexicon = lexicon
        self.verdicts = workspace.log(
            self.name, f"{PLATFORM_POST}, text_preview string, {VERDICTS}"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        posts = filter_first_occurrences(batch).drop("sequence", "identity")
        self.verdicts.append(classify(posts, self.lexicon), self.batch_name(batch_id))


def _read_published_posts(job: StreamJob, topic: str) -> DataFrame:
    payload_fields = inline(array(from_json("payload", PLATFORM_POST)))
    posts = job.topics.sent_by(job.name, topic).select("message_id", payload_fields)
    return posts.selectExpr("*", "metadata.*", "timestamp AS sent_at")


def ingest_mastodon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated Spanish statuses from the hashtag polls to raw-tweets as plain text.

    Returns all published posts.
    """
    workspace = Workspace(spark, out_dir)
    statuses = workspace.in_log_order(data_dir, "mastodon_statuses")
    job = PollIngestion(workspace, "mastodon").catch_up(mastodon_posts(statuses))
    metadata_cols = "hashtag", "url", "created_at", "favourites", "reblogs"
    posts = _read_published_posts(job, RAW_TWEETS)
    return posts.select(
        "post_id", "text", "source", "author", "lang", "sent_at", *metadata_cols
    )


def ingest_reddit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Send each searched comment that has enough text to raw-comments once; returns all sent."""
    workspace = Workspace(spark, out_dir)
    comments = workspace.in_log_order(data_dir, "reddit_comments")
    job = PollIngestion(workspace, "reddit").catch_up(reddit_posts(comments))
    id_exprs = "message_id AS fetch_id", "original_id AS comment_id", "post_id"
    metadata_cols = "subreddit", "permalink", "parent_id", "created_utc", "score"
    posts = _read_published_posts(job, RAW_COMMENTS)
    return posts.selectExpr(
        *id_exprs, "text", "source", "author", "lang", "sent_at", *metadata_cols
    )


def ingest_chat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Send the channel messages among raw chat lines to raw-comments; returns all sent."""
    job = ChatIngestion(Workspace(spark, out_dir)).catch_up(
        chat_posts(stream_table(spark, data_dir, "chat_lines"))
    )
    return _read_published_posts(job, RAW_COMMENTS).selectExpr(
        "message_id AS line_id",
        "post_id",
        "author",
        "channel",
        "text",
        "source",
        "lang",
        "sent_at",
    )


def stream_dedup_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate posts by id, keeping the first delivery regardless of how late duplicates arrive.

    Posts without an id are always kept.
    """
    workspace = Workspace(spark, out_dir)
    return (
        PostDeduplication(workspace)
        .catch_up(workspace.in_log_order(data_dir, "raw_posts"))
        .posts.read()
    )


def live_sources_to_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union and classify the three platform streams, then aggregate the verdicts by source and UTC date."""
    workspace = Workspace(spark, out_dir)
    platform_streams = (
        mastodon_posts(workspace.in_log_order(data_dir, "mastodon_statuses")),
        reddit_posts(workspace.in_log_order(data_dir, "reddit_comments")),
        chat_posts(stream_table(spark, data_dir, "chat_lines")),
    )
    job = LiveVerdicts(workspace, load_lexicon(spark, data_dir))
    return (
        job.catch_up(reduce(DataFrame.unionByName, platform_streams))
        .verdicts.read()
        .groupBy("source", utc_date("timestamp").alias("post_date"))
        .agg(
            count("*").alias("total"),
            *detection_count_aggs(),
            avg("toxicity_score").alias("avg_toxicity"),
        )
        .drop("political_count")
    )
