"""An unpruned n-gram language model with Good-Turing discounting and Katz backoff.

For a context h and a word w, where c is the count and d is the discount for counts up to `max_discounted`:

    P(w | h) = d * c(h w) / c(h)                            if h w was seen
             = weight(h) * P(w | h without its first word)  otherwise

The backoff weight redistributes exactly the discounted probability mass to unseen words. Mass discounted from
unigrams goes to a single unknown token. Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text
token is appended.

The model is a Parquet table bucketed by shard, and is never broadcast or collected. Documents are processed in
blocks of a few megabytes. Each block routes only its *distinct* words and n-grams to their shards for counting or
lookup. This limits skew: even the most frequent n-gram adds at most one entry per block to its shard. Backoff
weights are aggregated the same way, from one partial sum per shard. Entries are packed into one row per block and
shard for the shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.llm import katz_tasks as tasks
from hooplake.llm.katz_tasks import (
    BLOCKS_SCHEMA,
    CONTEXT_SUMS_SCHEMA,
    MESSAGES_SCHEMA,
    SHARDS_SCHEMA,
    ModelConfig,
    Smoothing,
)
from hooplake.llm.storage import (
    MaterializedTable,
    read_bucketed,
    shuffle_partitions,
    materialize_bucketed,
)
from hooplake.sources.folders import Folder

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_MANIFEST = "model.json"
_ENTRIES_PER_ROW = 1000
_BYTES_PER_TOKEN = 6
_MAX_BLOCK_BYTES = 64 << 20
_MAX_SHARD_TOKENS = 32_000_000


@dataclass(frozen=True)
class TaskSizes:
    """Target text bytes per block and tokens per shard. These bound memory usage and do not affect scores."""

    block_bytes: int = 6 << 20
    shard_tokens: int = 750_000

    @classmethod
    def for_corpus(cls, text_bytes: int) -> Self:
        """Scale task sizes with the square root of the corpus size, capped at about 3 GB of memory per task.

        Every block sends a row to every shard. This scaling limits the shuffle to one row per thousand tokens for
        up to 2 TB of text.
        """
        balanced_bytes = math.isqrt(text_bytes * _ENTRIES_PER_ROW * _BYTES_PER_TOKEN)
        block_bytes = min(max(balanced_bytes, cls.block_bytes), _MAX_BLOCK_BYTES)
        shard_tokens = _ENTRIES_PER_ROW * text_bytes // block_bytes
        return cls(
            block_bytes, min(max(shard_tokens, cls.shard_tokens), _MAX_SHARD_TOKENS)
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. `tables` has one row per shard, with its packed `words` and `ngrams`."""

    tables: DataFrame
    shape: ModelConfig
    smoothing: Smoothing
    sizes: TaskSizes

    def save(self, folder: str) -> None:
        """Copy the model from the shared folder to a new folder, so that any session can `load` it."""
        spark = self.tables.sparkSession
        num_buckets = shuffle_partitions(spark)
        saved_table = materialize_bucketed(
            self.tables.repartition(num_buckets, "shard"),
            "shards",
            ["shard"],
            num_buckets,
            folder,
        )
        manifest = {
            name: asdict(getattr(self, name))
            for name in ("shape", "smoothing", "sizes")
        }
        manifest |= {
            "table": saved_table.folder.name,
            "schema": self.tables.schema.jsonValue(),
            "buckets": num_buckets,
        }
        Folder(spark, folder).write_text(
            _MANIFEST, json.dumps(manifest, default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from `folder`."""
        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST))
        schema = StructType.fromJson(manifest["schema"])
        tables = read_bucketed(
            spark,
            f"{folder}/{manifest['table']}",
            schema,
            ["shard"],
            manifest["buckets"],
        )
        smoothing = Smoothing(
            **manifest["smoothing"]
            | {"losses": np.array(manifest["smoothing"]["losses"])}
        )
        return cls(
            tables,
            ModelConfig(**manifest["shape"]),
            smoothing,
            TaskSizes(**manifest["sizes"]),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `n_known` (seen in training) and two log10 probabilities.

        `score` comes from this model and `base_score` from a unigram baseline with add-one smoothing. A null or
        empty text contains only the end-of-text token. If the model was fitted on an empty corpus, every token is
        unknown and both scores are 0.
        """
        with _store_blocks(documents, self.sizes) as blocks:
            # Replicate the shards so that a corpus much larger than the training corpus does not overload them.
            copies = math.ceil(
                _count_tokens(blocks)
                / (2 * self.sizes.shard_tokens * self.shape.shards)
            )
            word_ids = _lookup_words(blocks, self.tables, self.shape, copies)
            blocks_with_ids = _apply_cogrouped(
                blocks,
                word_ids,
                ["block"],
                partial(tasks.attach_words, shape=self.shape),
                BLOCKS_SCHEMA,
            )
            encoded = _store(blocks_with_ids, "encoded-blocks", "block").rows
        requests = encoded.drop("doc_ids").mapInArrow(
            partial(tasks.ask_for_ngrams, shape=self.shape), MESSAGES_SCHEMA
        )
        lookup_fn = partial(tasks.answer_ngrams, shape=self.shape)
        responses = _query_shards(
            self.tables.select("shard", "ngrams"), requests, lookup_fn, copies
        )
        score_block = partial(
            tasks.evaluate, shape=self.shape, smoothing=self.smoothing
        )
        return _apply_cogrouped(
            encoded, responses, ["block"], score_block, _SCORES_SCHEMA
        )


def fit_katz(
    documents: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    sizes: TaskSizes | None = None,
) -> KatzModel:
    """Fit a model on all n-grams up to `order`, without pruning, and store it in the shared folder."""
    if order < 2 or max_discounted < 1:
        raise ValueError("order must be at least 2, and max_discounted at least 1")
    sizes = sizes or TaskSizes.for_corpus(
        documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    with _store_blocks(documents, sizes) as blocks:
        num_tokens = _count_tokens(blocks)
        min_shards = documents.sparkSession.sparkContext.defaultParallelism
        shape = ModelConfig(
            order,
            max_discounted,
            max(math.ceil(num_tokens / sizes.shard_tokens), min_shards),
        )
        counts_table = _count_ngrams(blocks, shape)

    with counts_table as counts:
        smoothing = Smoothing.good_turing(
            num_tokens, _collect_histograms(counts, shape)
        )
        task_kwargs = {"shape": shape, "smoothing": smoothing}
        context_sums = (
            counts.select("ngrams")
            .dropna()
            .mapInArrow(
                partial(tasks.send_context_sums, **task_kwargs), CONTEXT_SUMS_SCHEMA
            )
        )
        weighted = _apply_cogrouped(
            counts,
            context_sums,
            ["shard"],
            partial(tasks.weigh_contexts, **task_kwargs),
            SHARDS_SCHEMA,
        )
        return KatzModel(
            _store(weighted.drop("histogram"), "katz-model", "shard").rows,
            shape,
            smoothing,
            sizes,
        )


def _count_ngrams(blocks: DataFrame, shape: ModelConfig) -> MaterializedTable:
    count_words = partial(tasks.count_words, shape=shape)
    messages = _route_words_to_shards(blocks, shape, counted=True).repartition(
        shuffle_partitions(blocks.sparkSession), "shard"
    )
    with _store(
        messages.groupBy("shard").applyInArrow(
            lambda group: count_words(group), SHARDS_SCHEMA
        ),
        "words",
        "shard",
    ) as words:
        word_ids = _lookup_words(blocks, words, shape, copies=1)
        messages = _apply_cogrouped(
            blocks,
            word_ids,
            ["block"],
            partial(tasks.send_counts, shape=shape),
            MESSAGES_SCHEMA,
        )
        counts = _apply_cogrouped(
            words,
            messages,
            ["shard"],
            partial(tasks.count_ngrams, shape=shape),
            SHARDS_SCHEMA,
        )
        return _store(counts, "ngram-counts", "shard")


def _collect_histograms(counts: DataFrame, shape: ModelConfig) -> np.ndarray:
    totals = np.zeros(shape.order * (shape.max_discounted + 3), np.int64)
    for bin_index, total in (
        counts.select(F.posexplode("histogram")).groupBy("pos").sum("col").collect()
    ):
        totals[bin_index] = total
    return totals.reshape(shape.order, -1)


def _store_blocks(documents: DataFrame, sizes: TaskSizes) -> MaterializedTable:
    split_fn = partial(tasks.split_into_blocks, block_bytes=sizes.block_bytes)
    return _store(
        documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            split_fn, BLOCKS_SCHEMA
        ),
        "blocks",
        "block",
    )


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("tokens")).first()[0] or 0


def _route_words_to_shards(
    blocks: DataFrame, shape: ModelConfig, counted: bool
) -> DataFrame:
    return blocks.select("block", "words").mapInArrow(
        partial(tasks.send_words, shape=shape, counted=counted), MESSAGES_SCHEMA
    )


def _lookup_words(
    blocks: DataFrame, tables: DataFrame, shape: ModelConfig, copies: int
) -> DataFrame:
    requests = _route_words_to_shards(blocks, shape, counted=False)
    return _query_shards(
        tables.select("shard", "words"),
        requests,
        partial(tasks.answer_words, shape=shape),
        copies,
    )


def _query_shards(
    tables: DataFrame,
    requests: DataFrame,
    lookup_fn: Callable[..., pa.Table],
    copies: int,
) -> DataFrame:
    if copies <= 1:
        return _apply_cogrouped(tables, requests, ["shard"], lookup_fn, MESSAGES_SCHEMA)
    replicated_tables = tables.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    )
    salted_requests = requests.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(copies))
    )
    return _apply_cogrouped(
        replicated_tables,
        salted_requests,
        ["shard", "copy"],
        lookup_fn,
        MESSAGES_SCHEMA,
    )


def _apply_cogrouped(
    bucketed: DataFrame,
    messages: DataFrame,
    keys: list[str],
    task: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each bucketed row with its messages and apply `task`. Only the messages are shuffled."""
    return (
        bucketed.groupBy(*keys)
        .cogroup(messages.groupBy(*keys))
        .applyInArrow(lambda left, right: task(left, right), schema)
    )


def _store(df: DataFrame, name: str, bucket_key: str) -> MaterializedTable:
    return materialize_bucketed(
        df, name, [bucket_key], shuffle_partitions(df.sparkSession)
    )
