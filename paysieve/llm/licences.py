"""Detect licences by the digest of their canonical text, using only Spark SQL functions.

Canonicalisation follows the SPDX matching guidelines in ignoring case, punctuation, whitespace, comment markers,
list numbering, copyright lines and spelling variants. Any other change produces a different digest, so a modified
licence never matches the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from paysieve.functions.columns import constant_table, with_column_evaluated_once
from paysieve.llm.licence_texts import known_texts
from paysieve.workspace import scratch, stored

# Maps spelling variants to their canonical forms, in lower case and without spaces.
SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "https": "http",
}
COPYRIGHT_LINE = r"(?:©|\(c\) *\d{4}|copyright[ :]*(?:©|\(c\)|\d{4}|[<\[]y))[^\n]*"
LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"
LINE_NOISE = rf"\n[ \t#*/;%!<>-]*+(?:{COPYRIGHT_LINE}|{LIST_MARKER})"
MAX_BROADCAST_DIGESTS = 500_000
PARAGRAPH_BREAK = "\n\n+"
# Paragraph prefixes are hashed into a fixed number of buckets to bound the set of known prefix hashes.
OPENING_LETTERS, OPENING_HASHES = 12, 1 << 16


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the entries in ``licence_texts`` as a DataFrame with ``license`` and ``text`` columns."""
    rows = [{"license": licence, "text": text} for licence, text in known_texts()]
    return constant_table(spark, rows, "license: string, text: string")


def find_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``license``, the SHA-256 ``digest`` and a ``whole_text`` flag for each match.

    The full text is matched against the catalogue. Since a licence is usually only part of a document, such as a file
    header, so is each paragraph, each line, and each run of paragraphs that shares a prefix with a multi-paragraph
    entry. ``catalogue`` has ``license`` and ``text`` columns. A text listed under several names takes the first
    alphabetically, and entries without letters or digits are ignored. Null and empty texts never match.
    """
    entries = _with_paragraphs(catalogue.select("license", "text")).withColumn(
        "wording", _canonicalise_wording(col("text"))
    )
    entries = entries.where(col("license").isNotNull() & (col("wording") != ""))
    lookup = entries.groupBy(
        sha2("wording", 256).alias("digest"), octet_length("wording").alias("size")
    ).agg(
        F.min("license").alias("license"),
        F.max(size("paragraphs")).alias("paragraph_count"),
        collect_set(_prefix_hash(get("paragraphs", 0))).alias("openings"),
    )
    lookup = stored(lookup, "licence-digests")
    digest_count, max_bytes = lookup.agg(count("*"), F.max("size")).first()

    runs = _candidate_paragraph_runs(lookup.where(col("paragraph_count") > 1))
    spans = concat(array("text"), runs, "paragraphs", split("text", "\n"))
    spans = array_distinct(transform(spans, lambda span: replace(span, lit("\n"))))
    spans = _with_paragraphs(docs.select("doc_id", "text")).select(
        "doc_id", posexplode(spans).alias("place", "part")
    )
    # Spelling normalisation never halves a text's length, so spans over twice the longest entry cannot match.
    spans = spans.where(octet_length("part").between(1, 2 * (max_bytes or 0)))
    digests = with_column_evaluated_once(
        spans, "digest", sha2(_canonicalise_wording(col("part")), 256)
    )
    matches = digests.join(
        broadcast(lookup) if digest_count <= MAX_BROADCAST_DIGESTS else lookup, "digest"
    )
    return matches.select(
        "doc_id", "license", "digest", (col("place") == 0).alias("whole_text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``has_license``, ``licenses`` and ``is_license_text`` for each input row.

    ``licenses`` is a sorted, comma-separated list of identifiers, or null if there are none. ``is_license_text`` is
    true when the entire document is a licence. Rows with the same ``doc_id``, including null, share their matches.
    Empty input returns an empty result.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    with scratch(docs.sparkSession):
        licence_ids = array_join(sort_array(collect_set("license")), ",").alias(
            "licenses"
        )
        matches = find_licences(docs, catalogue).groupBy(
            col("doc_id").alias("licensed")
        )
        matches = stored(
            matches.agg(licence_ids, F.max("whole_text").alias("whole_text")),
            "licences",
            is_result=True,
        )
    joined = docs.select("doc_id").join(
        matches, col("doc_id").eqNullSafe(col("licensed")), "left"
    )
    is_licence = coalesce("whole_text", lit(False)).alias("is_license_text")
    return joined.select(
        "doc_id",
        col("licenses").isNotNull().alias("has_license"),
        "licenses",
        is_licence,
    )


def _with_paragraphs(texts: DataFrame) -> DataFrame:
    normalised = with_column_evaluated_once(
        texts, "text", btrim(_normalise_text(), lit("\n"))
    )
    return with_column_evaluated_once(
        normalised, "paragraphs", split("text", PARAGRAPH_BREAK)
    )


def _candidate_paragraph_runs(lookup: DataFrame) -> Column:
    """Return runs of consecutive ``paragraphs`` whose prefix hash and byte length appear in ``lookup``.

    A run may have up to twice the maximum paragraph count of any catalogue entry.
    """
    exploded = lookup.withColumn("opening", explode("openings"))
    summary = exploded.agg(
        collect_set("opening"), collect_set("size"), F.max("paragraph_count")
    )
    prefix_hashes, sizes, max_paragraphs = summary.first()

    def build_runs(paragraph: Column, index: Column) -> Column:
        run_lengths = sequence(lit(2), lit(2 * (max_paragraphs or 1)))
        runs = transform(
            run_lengths,
            lambda length: array_join(F.slice("paragraphs", index + 1, length), ""),
        )
        candidates = F.filter(
            runs, lambda run: octet_length(_canonicalise_wording(run)).isin(sizes)
        )
        return when(_prefix_hash(paragraph).isin(prefix_hashes), candidates)

    return flatten(array_compact(transform("paragraphs", build_runs)))


def _prefix_hash(paragraph: Column) -> Column:
    prefix = left(
        _canonicalise_wording(left(paragraph, lit(4 * OPENING_LETTERS))),
        lit(OPENING_LETTERS),
    )
    return pmod(F.hash(prefix), lit(OPENING_HASHES))


def _normalise_text() -> Column:
    """Lower-case ``text``, strip copyright lines and list numbering, and keep only letters, digits and newlines."""
    lines = regexp_replace(concat(lit("\n"), lower("text")), LINE_NOISE, "\n")
    return regexp_replace(
        replace(lines, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]++", ""
    )


def _canonicalise_wording(normalised_text: Column) -> Column:
    text = replace(normalised_text, lit("\n"))
    for variant, canonical in SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text
