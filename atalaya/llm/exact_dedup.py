"""Exact deduplication by chunk recipe: the ordered ids of a text's content-defined chunks.

Texts are chunked map-side, and only their recipes are materialized and grouped. A chunk id is a truncated
digest. Chunks that share an id are compared byte for byte to rule out hash collisions, so equal recipes
guarantee equal texts. Only texts that contain such chunks are reread and have their distinct chunks
shuffled. Selecting them shuffles no other text as long as their ids are few enough to broadcast.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from atalaya.filesystem import materialize
from atalaya.llm.rows import filter_by_verdicts, id_key, row_key, select_texts_by_ids
from atalaya.operators.joins import choose_join, lookup_join

_DIGEST_BYTES = 32

# A chunk ends where the one-bit hashes of nine consecutive characters match this pattern. The bit is set
# for every second ASCII letter and digit, the space, and about half the characters of other major scripts.
_BOUNDARY_BITS = "110100010"
_SET_BIT_CHARS = string.ascii_letters[::2] + string.digits[::2] + r" а-мء-غぁ-と一-旿"


@dataclass(frozen=True)
class ChunkingConfig:
    """The minimum and maximum number of characters before a chunk's boundary pattern, and the chunk id length."""

    shortest: int = 1024
    longest: int = 8192
    id_bytes: int = 12

    def chunks(self, text: Column) -> Column:
        """Split a text into ordered chunks. Boundaries are content-defined, so an edit changes only nearby chunks."""
        boundary = "".join(
            f"[{_SET_BIT_CHARS}]" if bit == "1" else f"[^{_SET_BIT_CHARS}]"
            for bit in _BOUNDARY_BITS
        )
        pattern = (
            f"(?s).{{{self.shortest},{self.longest}}}?{boundary}|.{{1,{self.longest}}}"
        )
        return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _hash_chunk(chunk: Column, id_bytes: int) -> Column:
    return substring(unhex(sha2(chunk, 256)), 1, id_bytes)


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Materialize each row's verified ``recipe``, a unique ``row_no``, and its non-text columns as ``record``.

    On a hash collision, retry with chunk ids that are twice as long.
    """
    id_bytes = config.id_bytes
    rows = docs.select(id_key(), struct("*").dropFields("text").alias("record"), "text")
    while True:
        recipe = transform(
            config.chunks(col("text")), lambda chunk: _hash_chunk(chunk, id_bytes)
        )
        row_no = monotonically_increasing_id().alias("row_no")
        recipes = materialize(
            rows.select("id_key", "record", recipe.alias("recipe"), row_no)
        )
        if _is_collision_free(docs, recipes, config, id_bytes):
            return recipes.drop("id_key")
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2


def _is_collision_free(
    docs: DataFrame, recipes: DataFrame, config: ChunkingConfig, id_bytes: int
) -> bool:
    """Return whether every repeated chunk id maps to exactly one distinct chunk."""
    occurrences = recipes.select("id_key", explode("recipe").alias("chunk_id"))
    repeated_ids = materialize(
        occurrences.groupBy("chunk_id").count().filter("count > 1").select("chunk_id")
    )
    join = choose_join(repeated_ids)
    texts = select_texts_by_ids(docs, join(occurrences, repeated_ids, ["chunk_id"]))
    chunks = texts.select(explode_outer(config.chunks(col("text"))).alias("chunk"))
    distinct_chunks = chunks.select(
        _hash_chunk(col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    ).distinct()
    shared_chunks = join(distinct_chunks, repeated_ids, ["chunk_id"], "semi")
    return shared_chunks.groupBy("chunk_id").count().filter("count > 1").count() == 0


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Rows with identical texts form a duplicate group, in which exactly one row is kept: the one with the
    largest ``doc_id``, reported as ``keep_id``. Null ids sort lowest. Among tied rows, including fully
    identical ones, one is kept and all are counted. A null text equals the empty string, and texts can
    be any length. Other columns pass through, unless their name clashes with an added column. An empty
    input gives an empty result.
    """
    recipes = build_chunk_recipes(docs.drop("keep_id", "group_size", "kept"), config)
    sort_key = struct("record.doc_id", "row_no")
    groups = recipes.groupBy("recipe").agg(
        count("*").alias("size"), F.max(sort_key).alias("keeper")
    )
    with_groups = lookup_join(
        recipes, materialize(groups.filter("size > 1")), ["recipe"], "left"
    )
    canonical = coalesce("keeper", sort_key)
    return with_groups.select(
        "record.*",
        canonical["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical["row_no"] == col("row_no")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return the original rows that :func:`find_exact_duplicates` keeps when comparing the normalized texts."""
    text = normalize(col("text")) if normalize else col("text")
    dedup_results = find_exact_duplicates(
        docs.select("doc_id", row_key(), text.alias("text")), config
    )
    return filter_by_verdicts(docs, dedup_results.filter("group_size > 1"))
