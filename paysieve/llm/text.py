"""Words and fingerprints of a batch of texts, as Arrow and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.workspace import distribute_package

SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitised_text() -> Column:
    """The ``text`` column as valid UTF-8, with null read as empty."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_slices(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``slice_bytes`` in ``column``, which bounds the arrays built from them."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // slice_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def measure_texts(
    docs: DataFrame, measure: Callable[[pa.Array], dict], fields: str, *carried: Column
) -> DataFrame:
    """One row per document: ``doc_id``, the ``carried`` columns and the ``fields`` that ``measure`` computes."""
    distribute_package(docs.sparkSession)
    texts = docs.select("doc_id", *carried, sanitised_text())
    schema = StructType([*texts.schema.fields[:-1], *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | measure(batch["text"]),
                arrow_schema,
            )

    return texts.mapInArrow(measured, schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place, one to one."""
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order. A word is a run of anything but ASCII white space."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts. ``ids`` point into ``vocabulary``, ``owners`` into ``texts``; ``counts`` is per text."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(pieces.flatten(), "")
        encoded = pieces.flatten().filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            owners,
            np.bincount(owners, minlength=len(texts)),
        )

    def total(self, per_entry: pa.Array) -> np.ndarray:
        """For each text, the sum over its words of a whole number given per vocabulary entry."""
        weights = per_entry.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)

    def words_left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.ids))

    def window_hashes(self, width: int) -> np.ndarray:
        """For each word, a 64-bit hash of the ``width`` words that start there, or of as many as its text has left."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        entry_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )
        places = np.arange(len(self.ids)) + self.owners * width
        size = len(self.ids) + len(self.counts) * width
        padded = np.zeros(size + width, np.uint64)
        padded[places] = entry_hashes[self.ids]
        hashes = np.zeros(size, np.uint64)
        for offset in range(width):
            hashes *= HASH_MULTIPLIER
            hashes += padded[offset : offset + size]
        return mix_hashes(hashes[places])
