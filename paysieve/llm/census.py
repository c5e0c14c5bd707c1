"""Corpus-wide fingerprint counts, used to find which of a document's fingerprints are duplicated.

Documents are hash-partitioned into blocks. Each block pre-aggregates its fingerprints and sends one entry per distinct
value to the bucket responsible for that value range. Buckets sum the counts and return the totals in request order.
All entries for a (block, bucket) pair are packed into one row, so each fingerprint costs about six shuffle bytes, and
one that occurs in every document costs only one entry per block.

Within a bucket, fingerprints are keyed by 32 bits. Colliding fingerprints are counted together, consistently across
documents, so counts may be overestimated but never underestimated. Callers use them for ordering and pruning, never
to confirm a match.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.text import run_starts
from paysieve.workspace import distribute_package, get_shuffle_partition_count

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 4
# Per-row overhead, so that rows without text still count towards the block size.
ROW_BYTES = 64


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned evenly into blocks. Block assignment is deterministic across recomputations."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text: Column,
        *extra_cols: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> DocumentBlocks:
        """Partition ``doc_id``, ``text`` and ``extra_cols`` into blocks. See ``block_count`` for block sizing."""
        distribute_package(docs.sparkSession)
        df = docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
        (total_bytes,) = docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES)
        ).first()
        num_blocks = max(
            block_count(total_bytes or 0, block_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(
            df.withColumn("block", block_id).repartition(
                get_shuffle_partition_count(docs.sparkSession), "block"
            ),
            num_blocks,
        )

    def beside(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], dict],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup with ``other`` by block and apply ``func`` to each group. All calls reuse one shuffle of the text."""
        arrow_schema = to_arrow_schema(schema)

        def apply(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return pa.table(func(_sort_block(block), other_rows), arrow_schema)

        return (
            self.rows.groupBy(col("block"))
            .cogroup(other.groupBy(col("block")))
            .applyInArrow(apply, schema)
        )

    def census(
        self, fingerprint_func: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Count fingerprints across all blocks. Decode a block's result rows with ``decode_fingerprint_counts``.

        ``fingerprint_func`` returns a 64-bit fingerprint and a one-byte position in the block for each occurrence.
        """
        num_buckets = math.ceil(self.count / BLOCKS_PER_BUCKET)

        def build_requests(block: pa.Table) -> pa.Table:
            return _build_count_requests(
                block["block"][0].as_py(),
                *fingerprint_func(_sort_block(block)),
                num_buckets,
            )

        request_schema = (
            "block int, bucket int, keys binary, counts binary, places binary"
        )
        requests = self.rows.groupBy("block").applyInArrow(
            build_requests, request_schema
        )
        return requests.groupBy("bucket").applyInArrow(
            _build_count_responses, "block int, bucket int, grades binary, homes binary"
        )


def block_count(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of blocks for a target size of ``block_bytes``, capped at about ``sqrt(total_bytes)``.

    A fingerprint present in every block is a hot key: each block sends an entry to the same bucket. To limit this skew,
    block size grows with the square root of the corpus size beyond a few terabytes, which keeps that bucket within a
    small multiple of the others. At 100 TB, each block is 10 MB.
    """
    return math.ceil(total_bytes / max(block_bytes, math.isqrt(total_bytes)))


def decode_fingerprint_counts(
    fingerprints: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide count and first location of each fingerprint in a block.

    A count of 1 is exact; larger counts are rounded up by at most 20%. The location (the ``homes`` column) encodes the
    fingerprint's first occurrence in the corpus, so adjacent fingerprints in a duplicated span usually share it.
    """
    responses = responses.sort_by("bucket")
    log_counts = _unpack_binary(responses["grades"], np.uint8)
    first_locations = np.zeros(len(log_counts), np.int64)
    first_locations[log_counts > 0] = _unpack_binary(responses["homes"], np.uint32)
    inverse_idx = np.unique(fingerprints, return_inverse=True)[1]
    return (
        np.exp2(np.arange(256) / 4)[log_counts[inverse_idx]],
        first_locations[inverse_idx],
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _build_count_requests(
    block_id: int, fingerprints: np.ndarray, positions: np.ndarray, num_buckets: int
) -> pa.Table:
    order = np.argsort(fingerprints)
    key_starts = run_starts(fingerprints[order])
    distinct = fingerprints[order[key_starts]]
    bucket_ids = (
        (distinct >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int32)
    bucket_starts = run_starts(bucket_ids)
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block_id, np.int32),
            "bucket": bucket_ids[bucket_starts],
            "keys": _pack_binary(distinct.astype(np.uint32), bucket_starts),
            "counts": _pack_binary(
                np.diff(key_starts, append=len(order)).astype(np.uint32), bucket_starts
            ),
            "places": _pack_binary(
                np.minimum.reduceat(positions.astype(np.uint8)[order], key_starts),
                bucket_starts,
            ),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    request_sizes = pc.binary_length(questions["places"]).to_numpy()
    # Packing each key's index into the low 32 bits and sorting directly is much faster than argsort.
    packed_keys = _unpack_binary(questions["keys"], np.uint32).astype(
        np.uint64
    ) << np.uint64(32)
    packed_keys |= np.arange(len(packed_keys), dtype=np.uint64)
    packed_keys.sort()
    order = packed_keys.astype(np.uint32)
    key_starts = run_starts(packed_keys >> np.uint64(32))
    entries_per_key = np.diff(key_starts, append=len(order))

    totals = np.add.reduceat(
        _unpack_binary(questions["counts"], np.uint32)[order],
        key_starts,
        dtype=np.int64,
    )
    locations = np.repeat(
        questions["block"].to_numpy().astype(np.uint32) << np.uint32(8), request_sizes
    )
    locations |= _unpack_binary(questions["places"], np.uint8)
    log_counts = np.empty(len(order), np.uint8)
    first_locations = np.empty(len(order), np.uint32)
    log_counts[order] = np.repeat(
        np.ceil(4 * np.log2(totals)).astype(np.uint8), entries_per_key
    )
    first_locations[order] = np.repeat(
        np.minimum.reduceat(locations[order], key_starts), entries_per_key
    )

    request_starts = np.cumsum(request_sizes) - request_sizes
    duplicate_idx = np.flatnonzero(log_counts)
    return pa.table(
        {
            "block": questions["block"],
            "bucket": questions["bucket"],
            "grades": _pack_binary(log_counts, request_starts),
            "homes": _pack_binary(
                first_locations[duplicate_idx],
                np.searchsorted(duplicate_idx, request_starts),
            ),
        }
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` into one binary value, which Spark shuffles without per-element processing."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
