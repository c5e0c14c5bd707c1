"""Length-bucketed batching: pad similar-length sequences to a common length and batch them within a token budget."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from paysieve.functions.columns import constant_array
from paysieve.llm.text import measure_texts
from paysieve.operators.ordering import RangeBucketing, add_row_numbers
from paysieve.sources import files
from paysieve.workspace import stored

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"""
# A million consecutive whitespace characters overflow the tokenizer's stack, so long runs are encoded in chunks.
MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class PackingSettings:
    """Maximum sequence length, number of buckets, and token budget per batch (including padding).

    ``vocabulary`` is the path to a tiktoken rank file. It defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 32_768
    vocabulary: str | None = None

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.token_budget:
            raise ValueError(
                "buckets must be positive, and max_length between 1 and token_budget"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` bucket boundaries that minimise padding for a histogram of sequence lengths.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths. Each iteration
    allows one more bucket, ending at length ``j`` with the lowest-cost start. Ties go to the earliest start.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *map(histogram.get, lengths)])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cum_counts), int)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        prev_cost = cost.copy()
        best_start = np.zeros(len(cum_counts), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            best_start[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[best_start[end]]
        backpointers.append(best_start)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack_documents(
    docs: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents and assign them to batches; see ``plan_batches``. A null text has no tokens."""
    ranks = _broadcast_ranks(docs, settings)

    def count_tokens(texts: pa.Array) -> dict:
        return {
            "n_tokens": [len(_encode(text, ranks.value)) for text in texts.to_pylist()]
        }

    return plan_batches(
        stored(measure_texts(docs, count_tokens, "n_tokens long"), "token-counts"),
        settings,
    )


def plan_batches(
    token_counts: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign documents to batches from ``token_counts`` (``doc_id``, ``n_tokens``), which is scanned several times.

    Documents are split into sequences of at most ``max_length`` tokens, without truncation. Returns one row per
    sequence: ``doc_id``, ``piece``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and
    ``slot``. All indices are zero-based. Only the last batch in a bucket can be partial. Within a bucket, sequences
    are ordered by a hash of their ids, which mixes sources and is independent of partitioning.

    A document with a zero or null token count gets one row with a null bucket and batch. Duplicate rows and null ids
    are packed normally. Empty input returns an empty result.
    """
    max_length = settings.max_length
    doc_length = greatest(col("n_tokens").cast("long"), lit(0))
    offsets = sequence(
        lit(0).cast("long"), greatest(doc_length - 1, lit(0)), lit(max_length)
    )
    sequences = token_counts.select(
        "doc_id",
        posexplode(offsets).alias("piece", "token_start"),
        doc_length.alias("n_tokens"),
    )
    sequences = sequences.withColumn(
        "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_length))
    )
    non_empty = sequences.where(col("n_tokens") > 0)

    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = np.array(
        optimal_boundaries(histogram, settings.buckets) or [max_length]
    )
    bucket_by_length = np.searchsorted(boundaries, np.arange(boundaries[-1] + 1))
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        bucket_by_length[list(histogram)],
        np.fromiter(histogram.values(), np.int64),
    )
    batch_sizes = settings.token_budget // boundaries
    batch_counts = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values: np.ndarray):
        return constant_array(values.tolist(), "bigint")[col("bucket")]

    non_empty = non_empty.withColumn(
        "bucket",
        constant_array(bucket_by_length.tolist(), "int")[col("n_tokens").cast("int")],
    )
    sort_keys = ["bucket", xxhash64("doc_id", "piece", "n_tokens"), "doc_id", "piece"]
    numbered = add_row_numbers(
        non_empty,
        sort_keys,
        slicing=RangeBucketing.of(non_empty, sort_keys[:2], int(bucket_sizes.sum())),
    )
    index_in_bucket = (
        col("ordinal") - 1 - lookup_by_bucket(np.cumsum(bucket_sizes) - bucket_sizes)
    )
    batch_id = lookup_by_bucket(np.cumsum(batch_counts) - batch_counts) + call_function(
        "div", index_in_bucket, lookup_by_bucket(batch_sizes)
    )
    plan = numbered.withColumns(
        {
            "padded_length": lookup_by_bucket(boundaries),
            "batch_id": batch_id,
            "slot": index_in_bucket % lookup_by_bucket(batch_sizes),
        }
    )
    return plan.drop("ordinal").unionByName(
        sequences.where(col("n_tokens") == 0), allowMissingColumns=True
    )


def fill_batches(
    docs: DataFrame,
    plan: DataFrame,
    padding_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Build the planned batches: one row per ``batch_id``, with ``lengths`` and the padded ``token_ids`` matrix.

    ``doc_id`` is the join key, so it must be unique and non-null. A batch holds at most ``token_budget`` token ids.
    """
    ranks = _broadcast_ranks(docs, settings)
    max_length = settings.max_length

    def tokenize_and_split(texts: pa.Array) -> dict:
        encoded = (_encode(text, ranks.value) for text in texts.to_pylist())
        return {
            "pieces": [
                [ids[i : i + max_length] for i in range(0, len(ids), max_length)]
                for ids in encoded
            ]
        }

    tokenized = measure_texts(docs, tokenize_and_split, "pieces array<array<int>>")
    sequences = plan.join(
        tokenized.select("doc_id", posexplode("pieces").alias("piece", "ids")),
        ["doc_id", "piece"],
    )
    padding = array_repeat(
        lit(padding_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    rows = sort_array(
        collect_list(struct("slot", "n_tokens", concat("ids", padding).alias("ids")))
    )
    return sequences.groupBy("batch_id").agg(
        rows["n_tokens"].alias("lengths"), rows["ids"].alias("token_ids")
    )


def _broadcast_ranks(docs: DataFrame, settings: PackingSettings):
    path = (
        settings.vocabulary
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    return docs.sparkSession.sparkContext.broadcast(
        files.read_bytes(docs.sparkSession, path)
    )


@lru_cache(maxsize=1)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encode(text: str, rank_file: bytes) -> list[int]:
    encode = _tokenizer(rank_file).encode_ordinary
    split_points = [
        i
        for i in range(MAX_WHITESPACE_RUN, len(text), MAX_WHITESPACE_RUN)
        if text[i - MAX_WHITESPACE_RUN : i].isspace()
    ]
    if not split_points:
        return encode(text)
    return [
        token
        for start, end in pairwise([0, *split_points, len(text)])
        for token in encode(text[start:end])
    ]
