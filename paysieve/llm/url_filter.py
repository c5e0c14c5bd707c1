"""URL filtering: explicit rules first, then a classifier on the words in the host and path.

Hosts and paths contain *names*: runs of letters that often concatenate words, as in ``cheappills``. These are segmented
by Viterbi search using a unigram model of the page text, and multinomial naive Bayes scores the resulting words. Both
models are stored as tables and applied with joins, so neither has a vocabulary size limit.
"""

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    tanh,
    to_json,
    transform,
    translate,
    try_url_decode,
    when,
)

from paysieve.functions.columns import constant_table, with_column_evaluated_once
from paysieve.operators.joins import skew_aware_lookup_join
from paysieve.workspace import scratch, distribute_package, stored

ALLOW, BLOCK = "allow", "block"
# A hostname label has at most 63 characters. Longer runs of letters are split into multiple names.
NAME_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LENGTH = 24
# Words that mark a host as gambling, adult content, pharmacy spam, advertising or malware.
BLOCKED_WORDS = (
    *("casino", "bets", "betting", "poker", "jackpot", "gambling"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
    *("malware", "phishing", "warez"),
)
# Minimum relative frequency of a blocked word, so segmentation finds it even if no page contains it.
BLOCKED_WORD_SHARE = 1e-5


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return an allow or block ``verdict`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest matching ``rule`` takes precedence. Otherwise a page is blocked if ``block_probability`` exceeds 0.5.
    The classifier is trained on all pages with weak labels: the matching rule's verdict or, if none matches, whether
    the host contains a blocked word. ``host_words`` and ``path_words`` show how the URL was segmented.

    A null URL, or one without ``://``, has an empty ``host`` and ``path`` and gets the prior block probability.
    Null IDs and duplicate rows are classified like any other row. Empty input returns an empty result.
    """
    with scratch(pages.sparkSession):
        urls = stored(apply_rules(split_urls(pages), rules), "urls")
        segmented = segment_urls(urls, word_counts(pages, blocked_words))

        is_flagged = arrays_overlap(
            "host_words", lit(list(blocked_words)).cast("array<string>")
        )
        path_words = transform("path_words", lambda word: concat(lit("/"), word))
        examples = segmented.withColumns(
            {
                "tokens": concat("host_words", path_words),
                "blocked": coalesce(col("verdict") == BLOCK, is_flagged),
            }
        )
        examples = stored(examples, "url-tokens")
        scored = naive_bayes(examples, examples)
        verdict = coalesce(
            "verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
        )
        words = [
            array_join(name, " ").alias(name) for name in ("host_words", "path_words")
        ]
        result = scored.select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "block_probability",
            *words,
        )
        return stored(result, "url-verdicts", is_result=True)


def split_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host`` (between the first ``://`` and the path, with A-Z lower-cased) and ``path``."""
    url, pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.select(
        "page_id", host.alias("host"), regexp_extract(url, pattern, 2).alias("path")
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching ``rule`` (host plus path) and its ``verdict``. Ties go to the first rule listed."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        cond = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        best_match = best_match.when(
            cond, struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        )
    return urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def word_counts(pages: DataFrame, known_words: Sequence[str] = ()) -> DataFrame:
    """Count each lower-cased ``word`` outside HTML tags. ``known_words`` get a pseudocount so they always appear."""
    # Tags are skipped by matching them outside the capture group, which yields an empty string.
    tokens = regexp_extract_all("html", lit(r"(\p{L}++)|<[^<>]*+>"), 1)
    raw_counts = pages.select(explode(tokens).alias("word")).groupBy("word").count()
    raw_counts = stored(
        raw_counts.where(F.length("word").between(1, MAX_WORD_LENGTH)), "spellings"
    )
    pseudocount = math.ceil(
        (raw_counts.agg(F.sum("count")).first()[0] or 1) * BLOCKED_WORD_SHARE
    )
    known_df = constant_table(
        pages.sparkSession, [{"word": word} for word in known_words], "word: string"
    )
    words = raw_counts.unionByName(
        known_df.withColumn("count", lit(pseudocount).cast("long"))
    )
    return stored(
        words.groupBy(lower("word").alias("word")).agg(F.sum("count").alias("count")),
        "word-counts",
    )


def segment_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``host_words`` and ``path_words`` using ``counts`` (``word``, ``count``). Both inputs must be materialised.

    Paths are percent-decoded where possible. URLs with the same runs of letters share a join key, ``shape``, and are
    segmented once per key.
    """
    path = coalesce(try_url_decode("path"), "path")
    names = struct(
        _extract_names(lower("host")).alias("host"),
        _extract_names(lower(path)).alias("path"),
    )
    shape = md5(to_json(names))
    shapes = stored(
        urls.groupBy(shape.alias("shape"), names.alias("names")).agg(
            count("*").alias("pages")
        ),
        "shapes",
    )
    exploded_names = posexplode(concat("names.host", "names.path")).alias(
        "place", "name"
    )
    parts = shapes.withColumn("host_names", size("names.host")).select(
        "shape", "host_names", exploded_names
    )
    segmented = stored(
        segment_names(parts.groupBy("name").agg(count("*").alias("uses")), counts),
        "names",
    )

    def agg_words(condition: Column) -> Column:
        return flatten(
            sort_array(collect_list(when(condition, struct("place", "words"))))["words"]
        )

    in_host = col("place") < col("host_names")
    joined = skew_aware_lookup_join(parts, segmented, "name", "uses").unionByName(
        shapes.drop("names"), allowMissingColumns=True
    )
    shape_words = joined.groupBy("shape").agg(
        F.sum("pages").alias("pages"),
        agg_words(in_host).alias("host_words"),
        agg_words(~in_host).alias("path_words"),
    )
    keyed = with_column_evaluated_once(urls, "shape", shape)
    return skew_aware_lookup_join(
        keyed, stored(shape_words, "shape-words"), "shape", "pages"
    ).drop("shape", "pages")


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, preserving its ``uses`` count.

    Each name's substrings are first joined to ``counts`` to look up the frequencies of its candidate words.
    """
    distribute_package(names.sparkSession)
    total = counts.agg(F.sum("count")).first()[0] or 1

    def get_substrings(start: Column) -> Column:
        lengths = sequence(
            lit(1), least(F.length("name") - start + 1, lit(MAX_WORD_LENGTH))
        )
        return transform(lengths, lambda length: substr("name", start, length))

    substrings = array_distinct(
        flatten(transform(sequence(lit(1), F.length("name")), get_substrings))
    )
    hits = skew_aware_lookup_join(
        names.select("name", explode(substrings).alias("word")), counts, "word", "count"
    )
    lexicons = hits.groupBy("name").agg(
        map_from_entries(collect_list(struct("word", "count"))).alias("lexicon")
    )

    def add_words(batches):
        for batch in batches:
            words = [
                segment(row["name"], dict(row["lexicon"] or ()), total)
                for row in batch.to_pylist()
            ]
            yield batch.select(["name", "uses"]).append_column(
                "words", pa.array(words, pa.list_(pa.string()))
            )

    return names.join(lexicons, "name", "left").mapInArrow(
        add_words, "name string, uses long, words array<string>"
    )


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely word segmentation of a name using Viterbi search. Ties go to the longer last word.

    An out-of-vocabulary word gets a pseudocount of ``10 ** -len(word)``.
    """

    def log_prob(word: str) -> float:
        return (
            math.log10(counts[word]) if word in counts else -len(word)
        ) - math.log10(total)

    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        start = max(
            range(end), key=lambda start: best[start][0] + log_prob(name[start:end])
        )
        best.append(
            (
                best[start][0] + log_prob(name[start:end]),
                [*best[start][1], name[start:end]],
            )
        )
    return best[-1][1]


def naive_bayes(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Train on ``train_df`` (``tokens``, ``blocked``) and add ``block_probability`` to ``df`` from its ``tokens``.

    Counts and priors use Laplace (add-one) smoothing. Tokens absent from the training data are ignored.
    """
    blocked = count_if(col("blocked")).alias("blocked")
    allowed = count_if(~col("blocked")).alias("allowed")
    counts = (
        train_df.select("blocked", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(blocked, allowed)
    )
    counts = stored(counts, "token-counts")
    blocked_rows, allowed_rows = train_df.agg(blocked, allowed).first()
    blocked_total, allowed_total = counts.agg(
        F.sum(col("blocked") + 1), F.sum(col("allowed") + 1)
    ).first()
    ratio = (
        (col("blocked") + 1)
        / (col("allowed") + 1)
        * ((allowed_total or 1) / (blocked_total or 1))
    )
    weights = counts.select(
        "token",
        log(ratio).alias("weight"),
        (col("blocked") + col("allowed")).alias("uses"),
    )

    # Score each distinct token list only once.
    keyed = with_column_evaluated_once(df, "bag", md5(to_json("tokens")))
    bags = stored(keyed.groupBy("bag", "tokens").agg(count("*").alias("rows")), "bags")
    weighted = skew_aware_lookup_join(
        bags.select("bag", explode("tokens").alias("token")), weights, "token", "uses"
    )
    bag_weights = bags.join(
        weighted.groupBy("bag").agg(F.sum("weight").alias("weight")), "bag", "left"
    )
    log_odds = coalesce("weight", lit(0.0)) + math.log(
        (blocked_rows + 1) / (allowed_rows + 1)
    )
    probs = bag_weights.select(
        "bag",
        "rows",
        F.round((1 + tanh(log_odds / 2)) / 2, 12).alias("block_probability"),
    )
    return skew_aware_lookup_join(keyed, stored(probs, "chances"), "bag", "rows").drop(
        "bag", "rows"
    )


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(text, lit(NAME_PATTERN), 0)
