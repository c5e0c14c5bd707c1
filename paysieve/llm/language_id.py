"""Compression-based language identification: predict the language whose dictionary compresses the text best.

The compressor is configured so that only dictionary matches reduce the output size. Literals are left uncompressed,
and words are lower-cased and separated by two spaces so that even the shortest reach the minimum match length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from paysieve.functions.columns import constant_table, named
from paysieve.llm.text import sanitised_text, measure_texts, text_slices
from paysieve.workspace import distribute_package

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Compress in independent chunks; otherwise a long text matches its own earlier content instead of the dictionary.
CHUNK_BYTES = 2048
# Trailing spaces let the compressor search to the end of each chunk and stop it from storing short chunks uncompressed.
PADDING = b" " * 64
SEPARATOR = "  "
ENCODER_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 6,
    "target_length": 1,
    "hash_log": 15,
    "window_log": 17,
}
MIN_MARGIN = 0.02
# The margin at which the score equals 0.5.
HALF_SCORE_MARGIN = 0.02
# Words exclude ASCII punctuation, digits and whitespace. Scripts without spaces are split into short entries.
DICTIONARY_WORD_PATTERN = r"[a-z[^\x00-\x7F]]{1,24}"
NON_LETTER_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """One zstandard raw-content dictionary per language."""

    contents: dict[str, bytes]

    @classmethod
    def learn(
        cls, docs: DataFrame, sample_size: int = 500, dictionary_bytes: int = 1 << 15
    ) -> LanguageDictionaries:
        """Build a dictionary per ``lang`` from the words with the highest document frequency, most frequent last.

        Samples at most ``sample_size`` documents per language by hash, then deduplicates the texts. Rows with a null
        ``lang`` or no letters are ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.select("doc_id", col("lang").cast("string"), "text")
        labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        sample = _sample_per_language(labelled, sample_size)
        words = array_distinct(
            regexp_extract_all(lower("text"), lit(DICTIONARY_WORD_PATTERN), 0)
        )
        doc_words = (
            sample.select("lang", sanitised_text())
            .distinct()
            .select("lang", explode(words).alias("word"))
        )
        frequency_window = Window.partitionBy("lang").orderBy(
            desc("count"), xxhash64("word"), "word"
        )
        cumulative_bytes = F.sum(octet_length("word") + len(SEPARATOR)).over(
            frequency_window
        )
        entries = (
            doc_words.groupBy("lang", "word")
            .count()
            .withColumn("filled", cumulative_bytes)
        )
        sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)[
            "word"
        ]
        entries_by_lang = entries.where(col("filled") <= dictionary_bytes).groupBy(
            "lang"
        )
        rows = entries_by_lang.agg(array_join(sorted_words, SEPARATOR)).collect()
        return cls(
            {
                lang: (SEPARATOR + content + SEPARATOR).encode() + PADDING
                for lang, content in rows
            }
        )


def identify_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``rejected`` for each input row.

    The full lower-cased text is compressed with every dictionary, and the smallest output determines the language, with
    ties broken alphabetically. ``margin`` is the fraction of bytes saved relative to the second-best dictionary, and
    ``score`` maps it to [0, 1). Rows with a margin below ``min_margin`` are marked ``rejected``.

    If the text is null or has no letters, or there are no dictionaries, the row is ``und``, scores 0 and is rejected.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries.contents)
    schema = "lang_pred string, score double, margin double, rejected boolean"
    return measure_texts(
        docs, lambda texts: _classify(texts, broadcast_dicts.value, min_margin), schema
    )


def filter_identified(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, preserving all columns. Does not shuffle."""
    distribute_package(docs.sparkSession)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries.contents)
    aliased_docs = docs.select(
        *[
            sanitised_text() if name.lower() == "text" else named(name).alias(f"_{n}")
            for n, name in enumerate(docs.columns)
        ]
    )

    def filter_batches(batches):
        for batch in text_slices(batches):
            yield batch.filter(
                ~_classify(batch["text"], broadcast_dicts.value, min_margin)["rejected"]
            )

    return aliased_docs.mapInArrow(filter_batches, aliased_docs.schema).toDF(
        *docs.columns
    )


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` lowest-hash documents per language. Only about twice that many are shuffled."""
    counts = docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    fractions = [
        {"lang": lang, "share": 2 * sample_size / count} for lang, count in counts
    ]
    fractions = broadcast(
        constant_table(docs.sparkSession, fractions, "lang: string, share: double")
    )
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    candidates = docs.join(fractions, "lang").where(sample_key <= col("share"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return candidates.withColumn("place", row_number).where(col("place") <= sample_size)


def _classify(
    texts: pa.Array, dictionaries: dict[str, bytes], min_margin: float
) -> dict:
    lowered = (
        pc.utf8_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    normalised = [
        SEPARATOR.encode().join(
            [b"", *text.translate(NON_LETTER_TO_SPACE).split(), b""]
        )
        for text in lowered
    ]
    chunks = [
        text[i : i + CHUNK_BYTES] + PADDING
        for text in normalised
        for i in range(0, len(text), CHUNK_BYTES)
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [-(-len(text) // CHUNK_BYTES) for text in normalised]
    )
    params = zstandard.ZstdCompressionParameters(**ENCODER_PARAMS)

    def compute_compressed_sizes(content: bytes) -> np.ndarray:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        return np.bincount(
            text_indices, [len(compress(chunk)) for chunk in chunks], len(texts)
        )

    languages = sorted(dictionaries) or [UNDETERMINED]
    # With only one language, use a blank dictionary as the baseline for the margin.
    candidates = [dictionaries.get(language, PADDING) for language in languages] + [
        PADDING
    ] * (len(languages) == 1)
    sizes = np.array([compute_compressed_sizes(content) for content in candidates])
    best_indices, (best_sizes, second_sizes) = (
        sizes[: len(languages)].argmin(axis=0),
        np.sort(sizes, axis=0)[:2],
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    margins = np.where(has_letter, 1 - best_sizes / second_sizes, 0)
    return {
        "lang_pred": np.where(
            has_letter, np.array(languages, object)[best_indices], UNDETERMINED
        ),
        "score": margins / (margins + HALF_SCORE_MARGIN),
        "margin": margins,
        "rejected": ~has_letter | (margins < min_margin) | (not dictionaries),
    }
