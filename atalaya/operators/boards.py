"""Fixed-size topic and alert boards for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from atalaya.functions.expressions import quote_sql_strings
from atalaya.operators.groups import top_rows

# Dashboard topics, in display order.
BOARD_TOPICS = (
    "politica",
    "economia",
    "seguridad",
    "corrupcion",
    "derechos_humanos",
    "medioambiente",
    "educacion",
    "otros",
)
MAX_BOARD_ALERTS = 10


def topic_board(counts: DataFrame, topics: Sequence[str] = BOARD_TOPICS) -> DataFrame:
    """Sum ``posts`` by ``topic``, returning exactly one row for each entry in ``topics``."""
    struct_exprs = (
        f"struct({topic} AS topic, {position} AS board_position,"
        f" coalesce(sum(posts) FILTER (WHERE topic = {topic}), 0) AS posts)"
        for position, topic in enumerate(quote_sql_strings(topics), 1)
    )
    return counts.selectExpr(f"array({', '.join(struct_exprs)}) AS board").selectExpr(
        "inline(board)"
    )


def build_alert_board(
    burst_alerts: DataFrame, sla_alerts: DataFrame, limit: int = MAX_BOARD_ALERTS
) -> DataFrame:
    """Union the latest ``limit`` alerts of each type, with their rank within the type as ``recency``."""
    latest_bursts = top_rows(burst_alerts, [desc("window_end")], limit, "recency")
    latest_violations = top_rows(
        sla_alerts, [desc("alerted_at"), desc("message_id")], limit, "recency"
    )
    return latest_bursts.selectExpr(
        "alert_type", "recency", "window_end AS alerted_at", "total_toxic"
    ).unionByName(
        latest_violations.select(
            "alert_type", "recency", "alerted_at", "post_id", "latency_ms"
        ),
        allowMissingColumns=True,
    )
