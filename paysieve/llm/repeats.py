"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``width`` bytes in one document. A single suffix array over the corpus would have to fit
on one machine, so windows are partitioned instead, such that identical windows always land in the same shard:

1. A window's *anchor* (minimizer) is its substring with the smallest hash. Anchors are counted across the corpus, and
   a window whose anchor occurs only once cannot be a duplicate.
2. Each remaining window gets a *route*, a partition key that depends only on its bytes. Adjacent windows with the same
   route are shuffled together as a *passage*. Rare anchors are keyed by the location of their first occurrence, so
   duplicated text stays contiguous. Common anchors each get their own key, and windows with very common anchors are
   keyed individually, so no route is too large for one task.
3. A shard holds a few complete routes. Its suffix array and longest common prefix (LCP) array group identical windows,
   and all occurrences outside the earliest document are reported back to their source blocks. More frequent text
   produces shorter passages, so each task merges adjacent runs and batches many runs for a block into one row.

Hashes only determine where bytes are compared, so collisions affect performance but never results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, size, when, xxhash64
from pyspark.sql.types import StructType

from paysieve.functions.columns import named
from paysieve.llm.census import (
    BLOCK_BYTES,
    ROW_BYTES,
    DocumentBlocks,
    decode_fingerprint_counts,
)
from paysieve.llm.suffix_array import uint64_windows, permuted_lcp, suffix_array
from paysieve.llm.text import HASH_MULTIPLIER, concat_ranges, run_starts, mix_hashes
from paysieve.workspace import get_shuffle_partition_count

ANCHOR_BYTES = 24
PASSAGE_WINDOWS = 2048
HASHING_STEP = 1 << 15
BLOCKS_PER_COMBINER = 1024
RUNS_PER_REPORT = 1 << 19
MAX_CHARACTER_BYTES = 4
SEPARATOR = 0xFF
MAX_DOC_ID = np.iinfo(np.int64).max

PASSAGE_FIELDS = (
    "route long, passage binary, doc_id long, block int, start long, windows long"
)
REPORT_FIELDS = "block int, starts array<long>, windows array<long>"
RESULT_FIELDS = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication.

    ``width`` is the minimum duplicate length in bytes, and ``whole_characters`` aligns spans to character boundaries.
    The other settings control task sizes and never affect results.
    """

    width: int = 50
    whole_characters: bool = False
    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 1 << 19
    common_anchor: int = 256
    very_common_anchor: int = 16_384

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ValueError("width must be at least 2")


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings(), *extra_cols: Column
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``; ``n_bytes``, the UTF-8 text length; ``spans``, the maximal removed runs
    as half-open byte ranges; ``kept``, the remaining bytes; and ``extra_cols``. Matching uses the original text.

    Null text is treated as empty. Duplicates within a document, or between rows with the same ``doc_id``, are kept.
    A null ``doc_id`` sorts last. Empty input returns an empty result.
    """
    text = coalesce(col("text"), lit("")).cast("binary")
    blocks = DocumentBlocks.of(
        docs, text, *extra_cols, block_bytes=settings.block_bytes
    )
    anchor_counts = blocks.census(partial(_locate_anchors, settings.width))
    passages = blocks.beside(
        anchor_counts,
        partial(_extract_passages, settings),
        StructType.fromDDL(PASSAGE_FIELDS),
    )
    shards = _deduplicate_passages(passages).repartition(
        get_shuffle_partition_count(docs.sparkSession), "route"
    )
    repeated = shards.sortWithinPartitions("route").mapInArrow(
        partial(_search_shards, settings), REPORT_FIELDS
    )
    schema = StructType(
        [*StructType.fromDDL(RESULT_FIELDS), *docs.select(*extra_cols).schema]
    )
    return blocks.beside(repeated, partial(_remove_repeated_spans, settings), schema)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document, preserving all columns.

    Partially matched characters are removed entirely, and ``n_chars`` is updated if present. Documents reduced to
    whitespace are dropped. Documents without duplicates, including null or empty ones, are unchanged.
    """
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name.lower() != "text"
    }
    extra_cols = [
        col("text").isNull().alias("was_null"),
        *[named(c).alias(alias) for c, alias in aliases.items()],
    ]
    has_repeats = size("spans") > 0
    deduped = find_repeats(docs, replace(settings, whole_characters=True), *extra_cols)
    deduped = deduped.withColumn(
        "text", when(~col("was_null"), col("kept").cast("string"))
    )

    def restore_column(name: str) -> Column:
        column = col(aliases.get(name, "text"))
        if name == "n_chars":
            column = when(
                has_repeats, F.length("text").cast(docs.schema[name].dataType)
            ).otherwise(column)
        return column.alias(name)

    return deduped.where(~has_repeats | col("text").rlike(r"\S")).select(
        *map(restore_column, docs.columns)
    )


class _TextBuffer:
    """Concatenated byte strings, with the offsets and document ID of each."""

    def __init__(
        self, strings: Iterable[bytes], doc_ids: np.ndarray, width: int
    ) -> None:
        strings = list(strings)
        self.raw = b"".join(strings)
        self.doc_ids = doc_ids
        self.width = width
        self.data = np.frombuffer(self.raw, np.uint8)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        n_windows = np.maximum(self.lengths - width + 1, 0)
        run_lengths = np.column_stack([n_windows, self.lengths - n_windows]).ravel()
        self.is_window = np.repeat(np.tile([True, False], len(strings)), run_lengths)

    def string_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, "right")

    def passages(self, starts: np.ndarray, n_windows: np.ndarray) -> Iterator[bytes]:
        return (
            self.raw[a:b]
            for a, b in zip(
                starts.tolist(), (starts + n_windows + self.width - 1).tolist()
            )
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, its position and the number of consecutive windows that share it."""
        length = min(ANCHOR_BYTES, self.width // 2)
        n_candidates = self.width - length + 1
        words = uint64_windows(self.data, 2 * self.width)
        minimizers = np.empty(len(self.data), np.uint32)
        for start in range(0, len(self.data), HASHING_STEP):
            end = min(start + HASHING_STEP, len(self.data))
            # Pack the position into the low 32 bits so the sliding minimum breaks ties by leftmost position.
            keys = _hash_windows(
                words, slice(start, end + n_candidates - 1), length
            ) & np.uint64(0xFFFFFFFF00000000)
            keys |= np.arange(start, end + n_candidates - 1, dtype=np.uint64)
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                keys = np.minimum(keys[:-step], keys[step:])
                covered = covered + step
            minimizers[start:end] = keys
        minimizers = minimizers[self.is_window]
        starts = run_starts(minimizers)
        positions = minimizers[starts]
        return (
            mix_hashes(_hash_windows(words, positions, length)),
            positions,
            np.diff(starts, append=len(minimizers)),
        )

    def repeated_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of windows that also occur in a document with a smaller ID."""
        # Runs of the same byte are induced one step at a time; a separator after each string keeps them short.
        data = np.insert(self.data, self.ends, SEPARATOR)
        is_window = np.insert(self.is_window, self.ends, False)
        suffixes = suffix_array(data)
        group_starts = np.flatnonzero(
            (permuted_lcp(data, suffixes) < self.width)[suffixes]
        )
        doc_ranks = np.unique(self.doc_ids, return_inverse=True)[1].astype(np.int32)
        ranks = np.where(
            is_window, np.repeat(doc_ranks, self.lengths + 1), len(doc_ranks)
        )[suffixes]
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, group_starts),
            np.diff(group_starts, append=len(suffixes)),
        )
        is_duplicate = np.empty(len(suffixes), bool)
        is_duplicate[suffixes] = ranks > min_ranks
        return _find_runs(
            np.delete(is_duplicate & is_window, self.ends + np.arange(len(doc_ranks)))
        )


def _build_text_buffer(table: pa.Table, column: str, width: int) -> _TextBuffer:
    return _TextBuffer(
        table[column].to_numpy(),
        table["doc_id"].fill_null(MAX_DOC_ID).to_numpy(),
        width,
    )


def _hash_windows(
    words: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    hashes = HASH_MULTIPLIER
    for offset in range(0, length, 8):
        chunk = words[offset:][positions]
        excess_bytes = offset + 8 - length
        hashes = mix_hashes(
            hashes
            ^ (chunk << np.uint64(8 * excess_bytes) if excess_bytes > 0 else chunk)
        )
    return hashes


def _find_runs(
    values: np.ndarray, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal non-zero values, splitting runs longer than ``max_length``."""
    starts = run_starts(values)
    lengths = np.diff(starts, append=len(values))
    starts, lengths = starts[values[starts] != 0], lengths[values[starts] != 0]
    if max_length is None:
        return starts, lengths
    n_chunks = -(-lengths // max_length)
    offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
    return np.repeat(starts, n_chunks) + offsets, np.minimum(
        np.repeat(lengths, n_chunks) - offsets, max_length
    )


def _locate_anchors(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    text = _build_text_buffer(block, "text", width)
    hashes, positions, _ = text.anchors()
    return hashes, positions // (len(text.data) // 256 + 1)


def _extract_passages(
    settings: RepeatSettings, block: pa.Table, census: pa.Table
) -> dict:
    """Split a block into passages keyed by route. A null passage marks windows already known to be duplicates."""
    text = _build_text_buffer(block, "text", settings.width)
    block_id = block["block"][0].as_py()
    anchors, _, n_windows = text.anchors()
    counts, first_locations = decode_fingerprint_counts(anchors, census)
    anchor_routes = (anchors >> np.uint64(2)).astype(np.int64) + 1
    tiers = [
        counts == 1,
        counts <= settings.common_anchor,
        counts <= settings.very_common_anchor,
    ]
    routes = np.zeros(len(text.data), np.int64)
    routes[text.is_window] = np.repeat(
        np.select(tiers, [0, first_locations + 1, anchor_routes], -1), n_windows
    )

    # Deduplicate very common windows within the block first, so only their earliest occurrences are shuffled.
    dup_starts, dup_lengths = _search_block(
        text, *_find_runs(routes < 0, PASSAGE_WINDOWS)
    )
    routes[concat_ranges(dup_starts, dup_lengths)] = 0
    hot_idx = np.flatnonzero(routes < 0)
    routes[hot_idx] = (
        _hash_windows(uint64_windows(text.data), hot_idx, settings.width)
        >> np.uint64(2)
    ) + np.uint64(1)

    starts, n_windows = _find_runs(routes, PASSAGE_WINDOWS)
    all_starts = np.append(starts, dup_starts)
    passages = pa.array(text.passages(starts, n_windows), pa.binary(), size=len(starts))
    return {
        "route": np.append(routes[starts], -dup_starts - 1),
        "passage": pa.concat_arrays([passages, pa.nulls(len(dup_starts), pa.binary())]),
        "doc_id": text.doc_ids[text.string_at(all_starts)],
        "block": np.full(len(all_starts), block_id, np.int32),
        "start": all_starts,
        "windows": np.append(n_windows, dup_lengths),
    }


def _search_block(
    text: _TextBuffer, starts: np.ndarray, n_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shard = _TextBuffer(
        text.passages(starts, n_windows),
        text.doc_ids[text.string_at(starts)],
        text.width,
    )
    dup_starts, dup_lengths = shard.repeated_windows()
    return (
        dup_starts + (starts - shard.starts)[shard.string_at(dup_starts)],
        dup_lengths,
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages within each bounded range of blocks, so only the earliest document's are suffix-sorted."""
    window_spec = Window.partitionBy(
        "route", floor(col("block") / BLOCKS_PER_COMBINER), "passage"
    )
    needs_search = col("passage").isNotNull() & (
        col("doc_id") == F.min("doc_id").over(window_spec)
    )
    return passages.withColumn("is_open", needs_search).withColumns(
        {
            "passage": when(col("is_open"), col("passage")),
            "route": when(col("is_open"), col("route")).otherwise(
                xxhash64("block", "start")
            ),
        }
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group rows sorted by route into tables of about ``shard_bytes`` each, without splitting a route."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        sizes = pc.binary_length(table["passage"]).fill_null(ROW_BYTES // 8).to_numpy()
        route_starts = run_starts(table["route"].to_numpy())
        boundaries = route_starts[
            run_starts((np.cumsum(sizes) - sizes)[route_starts] // shard_bytes)
        ].tolist() or [0]
        for start, end in pairwise(boundaries):
            yield table.slice(start, end - start)
        pending = table.slice(boundaries[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _search_shards(
    settings: RepeatSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's runs of duplicate windows, flushing whenever ``RUNS_PER_REPORT`` runs are buffered."""
    buffer, n_runs = [], 0
    for runs in _find_repeated_runs(settings, batches):
        buffer.append(runs)
        n_runs += len(runs)
        if n_runs >= RUNS_PER_REPORT:
            yield _build_report(buffer)
            buffer, n_runs = [], 0
    if n_runs:
        yield _build_report(buffer)


def _build_report(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge adjacent runs of windows and return one row per block. Runs from different texts are never adjacent."""
    blocks, starts, n_windows = (
        np.concatenate([b[name] for b in batches])
        for name in ("block", "start", "windows")
    )
    order = np.lexsort((starts, blocks))
    blocks = blocks[order]
    starts = starts[order]
    n_windows = n_windows[order]
    group_starts = np.flatnonzero(
        np.r_[True, (np.diff(blocks) != 0) | (np.diff(starts) != n_windows[:-1])]
    )
    blocks = blocks[group_starts]
    starts = starts[group_starts]
    n_windows = np.add.reduceat(n_windows, group_starts)
    offsets = np.append(run_starts(blocks), len(blocks))
    return pa.record_batch(
        {
            "block": blocks[offsets[:-1]],
            "starts": pa.ListArray.from_arrays(offsets, starts),
            "windows": pa.ListArray.from_arrays(offsets, n_windows),
        }
    )


def _find_repeated_runs(
    settings: RepeatSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _iter_shards(batches, settings.shard_bytes):
        yield from table.filter(pc.invert(table["is_open"])).select(
            ["block", "start", "windows"]
        ).to_batches()
        rows = table.filter(table["is_open"])
        shard = _build_text_buffer(rows, "passage", settings.width)
        dup_starts, dup_lengths = shard.repeated_windows()
        row_idx = shard.string_at(dup_starts)
        starts = dup_starts + (rows["start"].to_numpy() - shard.starts)[row_idx]
        yield pa.record_batch(
            {
                "block": rows["block"].to_numpy()[row_idx],
                "start": starts,
                "windows": dup_lengths,
            }
        )


def _remove_repeated_spans(
    settings: RepeatSettings, block: pa.Table, repeated: pa.Table
) -> dict:
    """Merge a block's runs of duplicate windows into byte spans and remove them from its texts."""
    text = _build_text_buffer(block, "text", settings.width)
    runs = pa.table(
        {name: pc.list_flatten(repeated[name]) for name in ("starts", "windows")}
    ).sort_by("starts")
    starts = runs["starts"].to_numpy()
    ends = np.maximum.accumulate(
        starts + runs["windows"].to_numpy() + settings.width - 1
    )
    row_idx = text.string_at(starts)
    if settings.whole_characters:
        is_continuation = np.append(text.data >> 6 == 0b10, False)
        is_continuation[text.starts] = False
        for _ in range(MAX_CHARACTER_BYTES - 1):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_idx = row_idx[is_span_start]

    keep_mask = np.ones(len(text.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    kept_bytes = text.data[keep_mask].tobytes()
    kept_ends = np.cumsum(
        text.lengths - np.bincount(row_idx, ends - starts, len(block)).astype(np.int64)
    )
    spans = pa.StructArray.from_arrays(
        [starts - text.starts[row_idx], ends - text.starts[row_idx]], ["start", "end"]
    )
    return dict(zip(block.column_names, block.columns)) | {
        "n_bytes": text.lengths,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(block) + 1)), spans
        ),
        "kept": [
            kept_bytes[start:end] for start, end in pairwise([0, *kept_ends.tolist()])
        ],
    }
