"""Tag incoming posts with their political subjects, and maintain live counts and examples per subject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from atalaya.functions.records import to_json_line
from atalaya.functions.text import null_to_empty, preview
from atalaya.operators.classify import with_topics
from atalaya.operators.layout import repartition_if_small
from atalaya.operators.matching import Lexicon
from atalaya.sources.posts import (
    QUARANTINED_MESSAGE,
    rejected_message,
    with_decoded_post,
)
from atalaya.sources.stores import StoredTable
from atalaya.sources.tables import load_lexicon, stream_table
from atalaya.sources.topics import TOPIC_METRICS, as_messages, read_payloads
from atalaya.streaming.job import StreamJob, Workspace, keep_newest

MAX_EXAMPLES_PER_TOPIC = 20
EXAMPLE_PREVIEW_LENGTH = 80

TOPIC_EVENT_SCHEMA = "post_id string, topics array<string>, classified_at timestamp"
EXAMPLE_SCHEMA = "topic string, recency int, msg_id bigint, preview string, source string, received_at timestamp"


class RecentExamples(StreamJob):
    """Maintains the latest 20 posts per subject from a stream of decoded posts."""

    name = "recent_examples"

    def __init__(self, workspace: Workspace, lexicon: Lexicon):
        super().__init__(workspace)
        self.lexicon = lexicon
        self.examples = workspace.table(self.name, EXAMPLE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_id", "text", "source", "received_at")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        _keep_examples(
            self.examples,
            _tag_posts(repartition_if_small(batch, "msg_id"), self.lexicon),
            batch_id,
        )


class TopicClassifier(StreamJob):
    """Publishes the subjects of every valid raw message, and maintains counts and recent examples per subject."""

    name = "topic_classifier"

    def __init__(self, workspace: Workspace, lexicon: Lexicon):
        super().__init__(workspace)
        self.lexicon = lexicon
        self.counts = workspace.table("topic_counts", "topic string, posts bigint")
        self.examples = workspace.table("topic_examples", EXAMPLE_SCHEMA)
        self.quarantine = workspace.log(f"quarantine/{self.name}", QUARANTINED_MESSAGE)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        posts = with_decoded_post(
            repartition_if_small(batch, "message_id"),
            "post_id string, text string, source string",
        ).select(
            col("message_id").alias("msg_id"),
            null_to_empty("post.post_id").alias("post_id"),
            "post.text",
            "post.source",
            "received_at",
            rejected_message().alias("rejected"),
        )
        writers = self._publish, self._count, self._keep_examples, self._set_aside
        self.fan_out(_tag_posts(posts, self.lexicon), batch_id, *writers)

    def _publish(self, tagged_posts: DataFrame, batch_id: int) -> None:
        messages = as_messages(
            tagged_posts.filter("rejected IS NULL"),
            TOPIC_METRICS,
            payload=to_json_line(
                "post_id", "topics", col("received_at").alias("classified_at")
            ),
            sequence=col("msg_id"),
            sent_at=col("received_at"),
        )
        self.topics.publish(messages, self.batch_name(batch_id))

    def _count(self, tagged_posts: DataFrame, batch_id: int) -> None:
        if not self.counts.has_reached(batch_id):
            increments = tagged_posts.filter("rejected IS NULL").selectExpr(
                "explode(topics) AS topic", "1L AS posts"
            )
            totals = (
                self.counts.read()
                .unionByName(increments)
                .groupBy("topic")
                .agg(F.sum("posts").alias("posts"))
            )
            self.counts.replace(totals, position=batch_id)

    def _keep_examples(self, tagged_posts: DataFrame, batch_id: int) -> None:
        _keep_examples(self.examples, tagged_posts.filter("rejected IS NULL"), batch_id)

    def _set_aside(self, tagged_posts: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            tagged_posts.filter("rejected IS NOT NULL").select("rejected.*"),
            self.batch_name(batch_id),
        )

    def events(self) -> DataFrame:
        return read_payloads(
            self.topics, TOPIC_METRICS, TOPIC_EVENT_SCHEMA, "message_id"
        )


def _tag_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    example_cols = {
        "preview": preview("text", EXAMPLE_PREVIEW_LENGTH),
        "source": null_to_empty("source"),
    }
    return with_topics(posts, lexicon).withColumns(example_cols).drop("text")


def _keep_examples(table: StoredTable, tagged_posts: DataFrame, batch_id: int) -> None:
    examples = tagged_posts.selectExpr(
        "explode_outer(topics) AS topic", "msg_id", "preview", "source", "received_at"
    )
    keep_newest(
        table,
        examples,
        batch_id,
        [desc("received_at"), desc("msg_id")],
        MAX_EXAMPLES_PER_TOPIC,
        per=["topic"],
    )


def stream_topic_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every valid raw message by political subject and return the published events."""
    job = TopicClassifier(Workspace(spark, out_dir), load_lexicon(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "raw_messages")).events()


def stream_topic_recent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest 20 example posts per subject."""
    job = RecentExamples(Workspace(spark, out_dir), load_lexicon(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "raw_posts")).examples.read()
