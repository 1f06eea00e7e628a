"""Compute perplexity under a hierarchical Pitman-Yor bigram model trained on the corpus itself (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens
that follow it, and a dish is a word type. Each table adds a customer to a shared parent restaurant, which
backs off to a uniform distribution over the vocabulary plus one unknown word. A Gibbs sweep samples the
table counts of all contexts, then those of the parent. Predictions are averaged over post-burn-in sweeps.

Two sets of auxiliary variables make dishes independent within a sweep, so it can run in parallel: a Gamma
variable per restaurant that replaces its total table count, and the parent's word distribution.

Nothing that grows with the corpus is broadcast or collected. Bigrams are partitioned into a square grid
of cells by context and word, spreading a frequent word across a full row and column. Unigrams are sharded
by word. Each document block pre-aggregates its counts and requests each distinct bigram or word only
once, which avoids hot keys.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from atalaya.llm.batches import map_batches, sizes_to_offsets
from atalaya.llm.parcels import (
    MESSAGE_SCHEMA,
    Depot,
    Inbox,
    build_messages,
    deliver,
    records,
)
from atalaya.llm.seating import sample_table_counts
from atalaya.llm.token_blocks import TokenBlock, build_token_blocks
from atalaya.llm.words import mix64

_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"""

_BLOCK_BIGRAM_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<i4")])
_BIGRAM_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<i8")])
_BLOCK_WORD_DTYPE = np.dtype([("word", "<u8"), ("count", "<i4")])
# "hosting" counts tables with the word as context; "serving" counts tables with it as the dish, in any context.
_TABLE_COUNT_DTYPE = np.dtype([("word", "<u8"), ("hosting", "<i8"), ("serving", "<i8")])
_WEIGHTS_DTYPE = np.dtype([("restaurant", "<f4"), ("dish", "<f4")])


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters for both model levels, the Gibbs chain length, and the block size in tokens."""

    discount: float = 0.9
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    base_smoothing: float = 0.1
    block_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        if (
            not discounts_valid
            or min(self.strength, self.parent_strength, self.burn_in, self.samples) <= 0
        ):
            raise ValueError(
                "discounts lie between 0 and 1; strengths, burn_in and samples are positive"
            )

    @property
    def kept_sweeps(self) -> range:
        return range(self.burn_in, self.burn_in + self.samples)

    @property
    def word_answer(self) -> np.dtype:
        return np.dtype(
            [
                ("count", "<i8"),
                ("escape", "<f4", (self.samples,)),
                ("parent", "<f4", (self.samples,)),
            ]
        )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a deterministic RNG for ``stream_key``, so a retried task draws the same samples."""
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class _GridPartitioner:
    side: int

    def cell(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return contexts % self.side * self.side + words % self.side

    def shard(self, words: np.ndarray) -> np.ndarray:
        return words % self.side**2

    def deliver(
        self,
        messages_df: DataFrame,
        handler: Callable[..., Iterator[pa.Table]],
        *handler_args: object,
    ) -> DataFrame:
        """Apply ``handler`` to the messages of each cell or shard. The number of cells equals the number of shards."""
        return deliver(messages_df, self.side**2, partial(handler, *handler_args))


@dataclass(frozen=True)
class _ParentTotals:
    """The parent restaurant's totals after a sweep. ``dishes`` is the vocabulary size, including the unknown word."""

    dishes: float
    customers: float
    tables: float
    dish_weight: float

    def uniform_mass(self, model: PitmanYorConfig) -> float:
        return (
            model.parent_strength + model.parent_discount * self.tables
        ) / self.dishes


def _build_requests(
    blocks_df: DataFrame, build_request: Callable[[TokenBlock], pa.Table]
) -> DataFrame:
    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from build_request(TokenBlock(batch, index)).to_batches()

    return map_batches(blocks_df, generate_requests, MESSAGE_SCHEMA)


def _build_bigram_request(grid: _GridPartitioner, block: TokenBlock) -> pa.Table:
    context_idx, word_idx, bigram_idx = block.pairs
    bigrams = records(
        _BLOCK_BIGRAM_DTYPE,
        block.words[context_idx],
        block.words[word_idx],
        block.training_counts(bigram_idx, len(word_idx)),
    )
    return build_messages(
        "pairs", bigrams, grid.cell(bigrams["context"], bigrams["word"]), block.address
    )


def _build_word_request(grid: _GridPartitioner, block: TokenBlock) -> pa.Table:
    word_counts = records(
        _BLOCK_WORD_DTYPE,
        block.words,
        block.training_counts(block.tokens, len(block.words)),
    )
    return build_messages("words", word_counts, grid.shard(block.words), block.address)


def _index_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words in the bigrams, and each bigram's context and word as indices into them."""
    words, indices = np.unique(
        np.concatenate([bigrams["context"], bigrams["word"]]), return_inverse=True
    )
    return words, indices[: len(bigrams)], indices[len(bigrams) :]


def _count_tables(
    words: np.ndarray,
    context_idx: np.ndarray,
    word_idx: np.ndarray,
    table_counts: np.ndarray | None = None,
) -> np.ndarray:
    return records(
        _TABLE_COUNT_DTYPE,
        words,
        np.bincount(context_idx, table_counts, len(words)),
        np.bincount(word_idx, table_counts, len(words)),
    )


def _sum_table_counts(
    words: np.ndarray, word_idx: np.ndarray, partial_counts: np.ndarray
) -> np.ndarray:
    return records(
        _TABLE_COUNT_DTYPE,
        words,
        *(
            np.bincount(word_idx, partial_counts[name], len(words))
            for name in ("hosting", "serving")
        ),
    )


def _count_bigrams(grid: _GridPartitioner, inbox: Inbox) -> Iterator[pa.Table]:
    """Aggregate a cell's bigram counts. Singletons always have one table, so only repeated bigrams are stored."""
    requests, block_ids = inbox.questions("pairs", _BLOCK_BIGRAM_DTYPE)
    keys, bigram_idx = np.unique(
        mix64(requests["context"]) + requests["word"], return_inverse=True
    )
    counts = np.bincount(bigram_idx, requests["count"]).astype(np.int64)
    representative_idx = np.empty(len(keys), np.int64)
    representative_idx[bigram_idx] = np.arange(len(bigram_idx))
    repeated = requests.take(representative_idx[counts > 1])
    yield inbox.keep(
        "repeated",
        records(
            _BIGRAM_DTYPE, repeated["context"], repeated["word"], counts[counts > 1]
        ),
    )
    # Slot 0 is reserved for unseen bigrams and slot 1 for singletons.
    slots = np.where(counts > 1, 1 + np.cumsum(counts > 1), counts).astype("<u4")
    yield inbox.keep("pair_slots", slots[bigram_idx], block_ids)
    singleton_counts = _count_tables(
        *_index_bigram_words(requests.take(representative_idx[counts == 1]))
    )
    yield inbox.send("singles", singleton_counts, grid.shard(singleton_counts["word"]))


def _count_words(inbox: Inbox) -> Iterator[pa.Table]:
    """Aggregate a shard's word counts and the fixed table counts from singleton bigrams."""
    requests, block_ids = inbox.questions("words", _BLOCK_WORD_DTYPE)
    words, slots = np.unique(requests["word"], return_inverse=True)
    counts = np.bincount(slots, requests["count"]).astype("<i8")
    singleton_counts = inbox.values("singles", _TABLE_COUNT_DTYPE)
    yield inbox.keep(
        "fixed_tables",
        _sum_table_counts(
            words, np.searchsorted(words, singleton_counts["word"]), singleton_counts
        ),
    )
    yield inbox.keep("counts", counts)
    yield inbox.keep("word_slots", slots.astype("<u4"), block_ids)
    yield inbox.send(
        "totals",
        np.array([counts.sum(), np.count_nonzero(counts)], float),
        np.zeros(2, int),
    )


def _resample_context_tables(
    model: PitmanYorConfig,
    grid: _GridPartitioner,
    sweep: int,
    parent: _ParentTotals,
    inbox: Inbox,
) -> Iterator[pa.Table]:
    """Resample table counts for a cell's repeated bigrams. Sweep 0 initializes them from the prior's power law."""
    bigrams = inbox.values("repeated", _BIGRAM_DTYPE)
    words, context_idx, word_idx = _index_bigram_words(bigrams)
    if sweep == 0:
        table_counts = np.rint(bigrams["count"] ** model.discount).astype("<i8")
    else:
        aux_weights = inbox.answers("weights", _WEIGHTS_DTYPE, grid.shard(words))
        parent_probs = aux_weights["dish"].astype(float) / (
            parent.dish_weight + parent.uniform_mass(model)
        )
        weights = (
            model.discount
            * aux_weights["restaurant"][context_idx]
            * parent_probs[word_idx]
        )
        table_counts = sample_table_counts(
            bigrams["count"],
            weights,
            model.discount,
            model.random(sweep, 1, inbox.address),
        )
    yield inbox.send(
        "tallies",
        _count_tables(words, context_idx, word_idx, table_counts),
        grid.shard(words),
    )
    yield inbox.keep(f"tables_{sweep}", table_counts)


def _resample_parent_tables(
    model: PitmanYorConfig, sweep: int, parent: _ParentTotals, inbox: Inbox
) -> Iterator[pa.Table]:
    """Resample parent table counts for a shard's words, and sample the auxiliary weights for the next sweep."""
    yield inbox.of_kind(f"tables_{sweep}")
    fixed_counts = inbox.values("fixed_tables", _TABLE_COUNT_DTYPE)
    partial_counts, cell_ids = inbox.questions("tallies", _TABLE_COUNT_DTYPE)
    word_idx = np.searchsorted(fixed_counts["word"], partial_counts["word"])
    sampled_counts = _sum_table_counts(fixed_counts["word"], word_idx, partial_counts)
    context_table_counts = fixed_counts["hosting"] + sampled_counts["hosting"]
    customer_counts = fixed_counts["serving"] + sampled_counts["serving"]

    # This auxiliary variable is global to the parent, so every shard samples it with the same seed.
    parent_aux_weight = model.random(sweep, 2).gamma(
        model.parent_strength / model.parent_discount + parent.tables
    )
    rng = model.random(sweep, 3, inbox.address)
    weights = np.full(
        len(customer_counts), model.parent_discount * parent_aux_weight / parent.dishes
    )
    table_counts = sample_table_counts(
        customer_counts, weights, model.parent_discount, rng
    )
    discounted_counts = customer_counts - model.parent_discount * table_counts
    word_weights = rng.gamma(discounted_counts + parent.uniform_mass(model)) * (
        customer_counts > 0
    )
    context_weights = rng.gamma(model.strength / model.discount + context_table_counts)
    yield inbox.send(
        "weights",
        records(_WEIGHTS_DTYPE, context_weights[word_idx], word_weights[word_idx]),
        cell_ids,
    )
    yield inbox.keep(
        f"escape_{sweep}",
        (model.strength + model.discount * context_table_counts).astype("<f4"),
    )
    yield inbox.keep(f"mass_{sweep}", discounted_counts.astype("<f4"))
    yield inbox.send(
        "totals",
        np.array([customer_counts.sum(), table_counts.sum(), word_weights.sum()]),
        np.zeros(3, int),
    )


def _build_responses(
    model: PitmanYorConfig, parents: dict[int, _ParentTotals], inbox: Inbox
) -> Iterator[pa.Table]:
    """Send each block the post-burn-in statistics for the bigrams and words it requested."""

    def stack_sweeps(kind: str, dtype: str) -> np.ndarray:
        return np.column_stack(
            [inbox.values(f"{kind}_{sweep}", dtype) for sweep in parents]
        )

    discounted_counts = inbox.values("repeated", _BIGRAM_DTYPE)[
        "count"
    ] - model.discount * stack_sweeps("tables", "<i8").mean(axis=1)
    slots, block_ids = inbox.questions("pair_slots", "<u4")
    yield inbox.send(
        "pair_answers",
        np.concatenate([[0, 1 - model.discount], discounted_counts]).astype("<f4")[
            slots
        ],
        block_ids,
    )

    uniform_masses = np.array(
        [parent.uniform_mass(model) for parent in parents.values()]
    )
    customer_counts = np.array([parent.customers for parent in parents.values()])
    parent_probs = (stack_sweeps("mass", "<f4") + uniform_masses) / (
        model.parent_strength + customer_counts
    )
    word_stats = records(
        model.word_answer,
        inbox.values("counts", "<i8"),
        stack_sweeps("escape", "<f4"),
        parent_probs,
    )
    slots, block_ids = inbox.questions("word_slots", "<u4")
    yield inbox.send("word_answers", word_stats.take(slots), block_ids)


def _score_block(
    model: PitmanYorConfig,
    grid: _GridPartitioner,
    num_train_tokens: int,
    vocab_size: float,
    block: TokenBlock,
    inbox: Inbox,
) -> pa.Table:
    context_idx, word_idx, bigram_idx = block.pairs
    discounted_counts = inbox.answers(
        "pair_answers",
        "<f4",
        grid.cell(block.words[context_idx], block.words[word_idx]),
    )
    word_stats = inbox.answers(
        "word_answers", model.word_answer, grid.shard(block.words)
    )
    counts = word_stats["count"].copy()
    sweep_stats = zip(
        word_stats["escape"].T.astype(float), word_stats["parent"].T.astype(float)
    )
    backoff_mass = (
        sum(
            backoff_weights[context_idx] * parent_probs[word_idx]
            for backoff_weights, parent_probs in sweep_stats
        )
        / model.samples
    )
    log_probs = np.log10(
        (discounted_counts + backoff_mass) / (model.strength + counts[context_idx])
    )
    unigram_log_probs = np.log10(
        (counts + model.base_smoothing)
        / (num_train_tokens + model.base_smoothing * vocab_size)
    )
    sum_per_document = partial(
        np.add.reduceat, indices=sizes_to_offsets(block.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.learn.to_numpy(zero_copy_only=False),
            "n_tokens": block.lengths,
            "n_known": sum_per_document((counts > 0)[block.tokens], dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), num_train_tokens),
            "base_score": sum_per_document(unigram_log_probs[block.tokens]),
            "score": sum_per_document(log_probs[bigram_idx]),
        }
    )


def _sum_shard_totals(store: Depot, num_totals: int) -> list[float]:
    """Sum the reported totals element-wise across all shards."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_totals = Inbox(pa.table(batch)).values("totals", "<f8")
            yield pa.record_batch(
                {"sums": [shard_totals.reshape(-1, num_totals).sum(axis=0)]}
            )

    partial_sums_df = map_batches(
        store.read("totals"), sum_batches, "sums array<double>"
    )
    return list(
        partial_sums_df.selectExpr(
            *(f"zeroifnull(sum(sums[{i}]))" for i in range(num_totals))
        ).first()
    )


def _run_sampler(
    model: PitmanYorConfig,
    grid: _GridPartitioner,
    bigram_store: Depot,
    word_store: Depot,
    num_known_words: float,
) -> Depot:
    """Run the Gibbs sampler, persisting each sweep, and build the blocks' responses from post-burn-in sweeps."""
    parent = _ParentTotals(num_known_words + 1, num_known_words, num_known_words, 0.0)
    parents, sample_dfs, prev_state = {}, [], None
    with ExitStack() as stack:
        for sweep in range(model.kept_sweeps.stop):
            bigrams_df = (
                bigram_store.read("repeated").union(prev_state.read("weights"))
                if prev_state
                else bigram_store.read("repeated")
            )
            context_tables_df = grid.deliver(
                bigrams_df, _resample_context_tables, model, grid, sweep, parent
            )
            state_df = grid.deliver(
                context_tables_df.union(word_store.read("fixed_tables")),
                _resample_parent_tables,
                model,
                sweep,
                parent,
            )
            state = stack.enter_context(Depot(state_df))
            if sample_dfs:
                prev_state.discard("weights")
            elif prev_state:
                prev_state.remove()
            parent, prev_state = (
                _ParentTotals(parent.dishes, *_sum_shard_totals(state, 3)),
                state,
            )
            if sweep in model.kept_sweeps:
                parents[sweep] = parent
                sample_dfs.append(
                    state.read(f"tables_{sweep}", f"escape_{sweep}", f"mass_{sweep}")
                )
        input_dfs = [
            bigram_store.read("repeated", "pair_slots"),
            word_store.read("counts", "word_slots"),
            *sample_dfs,
        ]
        prev_state.discard("weights")
        return Depot(
            grid.deliver(
                reduce(DataFrame.union, input_dfs), _build_responses, model, parents
            )
        )


def score_documents(
    docs_df: DataFrame, learn: Column, model: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``learn`` is true, then score the full text of every row.

    Text is ASCII-lowercased, split on ASCII whitespace, and terminated with one end token.
    The result contains ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the model's per-token ``perplexity``, and two log10 probabilities of the text:
    ``base_score`` under an additively smoothed unigram model and ``score`` under the Pitman-Yor model.
    The result is independent of input partitioning.

    Null or empty text yields only the end token, and text longer than the block size enlarges its block.
    A null ``learn`` value is treated as false. Duplicate rows and rows with null ids are counted and
    scored like any other. Without training data, all scores are 0. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    input_df = docs_df.select(
        col("doc_id").cast("long"), learn.eqNullSafe(True).alias("learn"), "text"
    )
    blocks_df = build_token_blocks(input_df, model.block_tokens)
    total_size = blocks_df.select(F.sum("size")).first()[0] or 1
    grid = _GridPartitioner(math.ceil(math.sqrt(total_size / model.block_tokens)))
    with Depot(
        grid.deliver(
            _build_requests(blocks_df, partial(_build_bigram_request, grid)),
            _count_bigrams,
            grid,
        )
    ) as bigram_store:
        word_requests_df = _build_requests(
            blocks_df, partial(_build_word_request, grid)
        )
        with Depot(
            grid.deliver(
                word_requests_df.union(bigram_store.read("singles")), _count_words
            )
        ) as word_store:
            bigram_store.discard("singles")
            num_train_tokens, num_known_words = _sum_shard_totals(word_store, 2)
            responses_df = _run_sampler(
                model, grid, bigram_store, word_store, num_known_words
            ).read("pair_answers", "word_answers")

    def score(block: pa.Table, messages: pa.Table) -> pa.Table:
        return _score_block(
            model,
            grid,
            int(num_train_tokens),
            num_known_words + 1,
            TokenBlock(block),
            Inbox(messages),
        )

    scored_df = (
        blocks_df.groupBy("address")
        .cogroup(responses_df.groupBy("target"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
