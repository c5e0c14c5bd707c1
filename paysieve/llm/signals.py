"""Document-level text statistics used by both the quality rules and the quality model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from paysieve.llm.text import HASH_MULTIPLIER, Words, measure_texts, run_starts

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_stops",
    "n_exclamations",
    "n_upper_words",
    "n_short_words",
    "n_plain_words",
    "n_distinct_words",
)
# Maps each ratio to its (numerator, denominator) columns. The ratio is 0 when the denominator is 0.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper_words", "n_words"),
    "short_share": ("n_short_words", "n_words"),
    "plain_share": ("n_plain_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}


def text_signals(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the ``COUNTS`` and ``RATIOS`` columns for each input row.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs at least twice in the text. Short words have at most three characters, and plain
    words contain only letters. All signals are 0 for null or empty text.
    """
    counts = measure_texts(
        docs, _compute_counts, ", ".join(f"{name} long" for name in COUNTS), *extra_cols
    )
    return counts.withColumns(
        {name: coalesce(try_divide(*pair), lit(0.0)) for name, pair in RATIOS.items()}
    )


def join_quality_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``quality`` labels of 0 or 1 on ``doc_id`` and deduplicate. Conflicting labels resolve to 0."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
        col("quality").isin(0, 1)
    )
    return df.join(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
    ).distinct()


def _compute_counts(texts: pa.Array) -> dict:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary)
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )

    def count_chars(characters: bytes) -> np.ndarray:
        return byte_counts[:, list(characters)].sum(axis=1)

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    row_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_counts = np.bincount(row_idx, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": line_counts - _count_distinct(line_ids, row_idx, len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_digits": count_chars(b"0123456789"),
        "n_stops": count_chars(b".,;:"),
        "n_exclamations": count_chars(b"!?"),
        "n_upper_words": words.total(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 1))
        ),
        "n_short_words": words.total(pc.less_equal(lengths, 3)),
        "n_plain_words": words.total(pc.utf8_is_alpha(words.vocabulary)),
        "n_distinct_words": _count_distinct(words.ids, words.owners, len(texts)),
    }


def _count_distinct(
    ids: np.ndarray, row_idx: np.ndarray, text_count: int
) -> np.ndarray:
    pairs = np.sort(row_idx << 32 | ids)
    return np.bincount(pairs[run_starts(pairs)] >> 32, minlength=text_count)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified word by word."""
    starts = np.flatnonzero(words.words_left() >= REPEAT_WIDTH)
    hashes = words.owners.astype(np.uint64)
    for offset in range(min(REPEAT_WIDTH, len(hashes))):
        hashes *= HASH_MULTIPLIER
        hashes[: len(hashes) - offset] += words.ids[offset:].astype(np.uint64)
    order = np.argsort(hashes[starts])
    candidates = starts[order[_has_equal_neighbour(hashes[starts[order]][None])]]

    ngrams = np.array(
        [
            words.owners[candidates],
            *[words.ids[candidates + offset] for offset in range(REPEAT_WIDTH)],
        ]
    )
    order = np.lexsort(ngrams)
    dup_starts = candidates[order[_has_equal_neighbour(ngrams[:, order])]]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[dup_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


def _has_equal_neighbour(columns: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(columns.shape[1] + 1, bool)
    equals_previous[1:-1] = (columns[:, 1:] == columns[:, :-1]).all(axis=0)
    return equals_previous[1:] | equals_previous[:-1]
