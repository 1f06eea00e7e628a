"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "shard slot kept keep_id group_size component component_id node score predicted lang_pred sequence_id offset "
    "record row_key row_no id_key ticket bucket count length value start host path verdict rule learn _salt _rank a.b"
).split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(
    seed: object, num_words: int, syllables: str = "ta re mi so la ku ne vo pi da"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and duplicate ids, and three identical rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text("long", 60_000)),
        (5, "x" * 50_000),
        (6, "ÑANDÚ İstanbul ΣΟΦΟΣ 😀 \x00 a\xa0b"),
        (None, generate_text("no id", 30)),
        (None, None),
        (7, generate_text("one", 30)),
        (7, generate_text("other", 30)),
        *[(-8, generate_text("thrice", 30))] * 3,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("theirs") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
