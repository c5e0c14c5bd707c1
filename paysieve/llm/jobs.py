"""Jobs that run the corpus operators on a folder of ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Jobs that train a model hold out documents by a checksum of the id, so their output can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from paysieve.llm.decontamination import flag_contaminated
from paysieve.llm.language_id import LanguageDictionaries, identify_languages
from paysieve.llm.language_model import LanguageModel
from paysieve.llm.licences import scan_licences
from paysieve.llm.near_duplicates import near_duplicate_groups
from paysieve.llm.packing import pack_documents
from paysieve.llm.quality_model import score_quality
from paysieve.llm.quality_rules import apply_quality_rules
from paysieve.llm.repeats import find_repeats
from paysieve.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from paysieve.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def length_bucketed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document tokens into padded batches, minimising padding as far as the length buckets allow."""
    return pack_documents(_read_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under neural and unigram models trained on 6/7 of the documents."""
    docs = _read_documents(spark, folder)
    is_held_out = _is_held_out(7, 2)
    model = LanguageModel.learn(docs.where(~is_held_out))
    train_tokens = lit(model.token_count).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    scores = model.score(docs)
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that occur in an earlier document, and hash the remaining text."""
    return find_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document as kept or rejected, using rules with a certified false rejection bound in every language."""
    rule_results = apply_quality_rules(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule_results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "failed_rules",
        "stratum",
        "rung",
        "risk_bound"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, using an additive model fit on 4/5 of the labels."""
    is_held_out = _is_held_out(5, 0)
    scores = score_quality(
        _read_documents(spark, folder),
        read_table(spark, folder, "labels").where(~is_held_out),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out, "score", predicted)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using compression dictionaries trained on 3/4 of the documents."""
    docs = _read_documents(spark, folder)
    is_held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        docs, LanguageDictionaries.learn(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", "score", "margin", "rejected"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the words in its URL."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates by linking documents whose five-word shingles have Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(_read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with changed numbers, names or units."""
    return flag_contaminated(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licences(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
