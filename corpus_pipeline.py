"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and packing into training batches.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.language_id import LanguageDictionaries, filter_identified
from paysieve.llm.near_duplicates import drop_near_duplicates
from paysieve.llm.packing import pack_documents
from paysieve.llm.repeats import remove_repeats
from paysieve.sources.tables import read_table
from paysieve.workspace import scratch, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or does not confidently match a language in ``lang``.

    Rows with a null ``lang`` are still classified. If every ``lang`` is null, there is no training data and all rows
    are dropped.
    """
    return filter_identified(docs, LanguageDictionaries.learn(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping one row with the smallest id per near-duplicate group. Texts with no words are ungrouped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and drop documents this leaves empty."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence with its length bucket and batch. Texts with no tokens get a null batch."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the batch plan.

    Each stage's output is materialised as Parquet on shared storage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark):
        for name, stage in STAGES:
            docs = stored(
                stage(spark, docs, sf_dir), name, is_result=name == STAGES[-1][0]
            )
    return docs
