"""Benchmark contamination detection, robust to changed numbers, names and units. Uses only Spark SQL functions.

Each text is tokenised, and its *template* is built by replacing *slots* with typed placeholders. Slots are numbers,
units that follow a number, and capitalised words, which are treated as names. Sliding windows over the template are
hash-joined to the benchmark's windows. Windows of lower-cased tokens are joined too, because changing the case of a
text changes its slots.

Matching windows with the same offset between item and document form an *alignment*. An alignment is valid only if its
slots are consistent: a value repeated in the item must map to the same value in the document each time. For example,
"Ann has 3 pens and Ann buys 3" matches "Bob has 7 pens and Bob buys 7", but not "Bob has 7 pens and Eve buys 2".
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    ltrim,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paysieve.operators.joins import ROWS_PER_SALT, salted_left_join
from paysieve.workspace import scratch, stored

NUMBER, UNIT, NAME = "#", "%", "@"
# Units of length, area, volume, mass, time, speed, temperature, data and currency. Each may take a plural suffix.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch ft foot feet yd yard
    mi mile acre hectare ml l liter litre cup pint gallon mg g kg gram kilogram ton tonne oz ounce lb pound
    ms sec second min minute hr hour day week month year mph kph degree percent kb mb gb tb byte
    cent dollar euro yen rupee usd eur gbp
""".split()
# Broadcast threshold for benchmark windows. Above it, only a Bloom filter of their join keys is broadcast.
MAX_BROADCAST_BYTES = 64 << 20
WINDOW_OVERHEAD_BYTES = 200
FILTER_BITS_PER_KEY = 4


@dataclass(frozen=True)
class MatchSettings:
    """Contamination thresholds and join tuning options.

    A document must cover ``min_tokens`` of an item's tokens, or all of a shorter item, with windows of ``window``
    tokens. Items shorter than ``min_item_tokens`` are skipped as too short to match reliably. The fraction of non-slot
    tokens in a template window must be at least ``min_literal_share``, which prevents false positives on tables of
    numbers and lists of names.

    The remaining settings tune the join and do not affect results.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_literal_share: float = 0.35
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    filter_cells: int = 1 << 20
    rows_per_salt: int = ROWS_PER_SALT


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``item_tokens`` is the item's length, ``matched_tokens`` counts its tokens covered by consistent alignments, and
    ``changed_slots`` counts the matched tokens that differ in the document. Null and empty texts never match. Items are
    deduplicated by text, keeping the smallest ``item_id``. Rows sharing a ``doc_id``, including null, are matched
    independently and aggregated in the output.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _tokenise(items, "item_id", xxhash64("text").alias("item")).withColumn(
        "item_tokens", size("words")
    )
    items = items.where(col("item_tokens") >= settings.min_item_tokens)
    item_windows = _hash_windows(
        items.withColumn("width", least("item_tokens", lit(settings.window)))
    )
    num_literals = size(
        F.filter("template", lambda token: ~token.isin(NUMBER, UNIT, NAME))
    )
    is_informative = (col("key") == xxhash64("words")) | (
        num_literals >= col("width") * settings.min_literal_share
    )
    item_windows = stored(
        item_windows.where(is_informative).distinct(), "benchmark-windows"
    )

    estimated_bytes = F.sum(
        2 * octet_length(array_join("words", "")) + WINDOW_OVERHEAD_BYTES
    )
    widths, estimated_bytes = item_windows.agg(
        collect_set("width"), estimated_bytes
    ).first()
    item_windows = item_windows.drop("width").withColumnsRenamed(
        {"start": "item_start", "words": "item_words"}
    )

    tokenised_docs = _tokenise(docs, "doc_id", xxhash64("text").alias("row"))
    tokenised_docs = tokenised_docs.withColumn(
        "width", explode(lit(sorted(widths) or [settings.window]))
    )
    doc_windows = _hash_windows(tokenised_docs).drop("template")
    if (estimated_bytes or 0) <= settings.max_broadcast_bytes:
        matches = doc_windows.join(broadcast(item_windows), "key")
    else:
        candidates = stored(
            _apply_bloom_filter(doc_windows, item_windows, settings.filter_cells),
            "likely-windows",
        )
        matches = salted_left_join(
            candidates, item_windows, "key", settings.rows_per_salt
        ).where(col("item").isNotNull())
    return _verify_alignments(matches).where(
        col("matched_tokens") >= least("item_tokens", lit(settings.min_tokens))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the number of matched items and the best match for each input row.

    Clean documents have a null ``item_id`` and zero counts. See ``find_leaks`` for null and duplicate handling.
    """
    with scratch(docs.sparkSession):
        best_match = F.min(
            struct(
                (-col("matched_tokens")).alias("rank"),
                "item_id",
                "matched_tokens",
                "changed_slots",
            )
        )
        leaks = find_leaks(docs, benchmark, settings).groupBy(
            col("doc_id").alias("leaky")
        )
        leaks = stored(
            leaks.agg(count("*").alias("n_items"), best_match.alias("best")),
            "leaks",
            is_result=True,
        )
    flagged = docs.select("doc_id").join(
        leaks, col("doc_id").eqNullSafe(col("leaky")), "left"
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        *[
            coalesce(f"best.{name}", lit(0)).alias(name)
            for name in ("matched_tokens", "changed_slots")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop every row whose ``doc_id`` has a benchmark match, preserving the input columns."""
    with scratch(docs.sparkSession):
        contaminated_ids = stored(
            find_leaks(docs, benchmark, settings).select("doc_id").distinct(),
            "leaks",
            is_result=True,
        )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _tokenise(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Tokenise ``text`` into two equal-length arrays: lower-cased ``words`` and the ``template``."""
    tokens = regexp_extract_all(
        "text", lit(r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"), 0
    )
    # The generator stops Catalyst from inlining and re-evaluating the regex at each use.
    normalised = df.select(
        *extra_cols,
        explode(array(concat(lit(" "), array_join(tokens, " ")))).alias("spaced"),
    )
    template = regexp_replace("spaced", r" \p{N}[^ ]*+", f" {NUMBER}")
    with_units = regexp_replace(
        template,
        rf"{NUMBER} (?i:(?:{'|'.join(UNITS)})(?:e?s)?)(?![^ ])",
        f"{NUMBER} {UNIT}",
    )
    template = regexp_replace(with_units, r" \p{Lu}[^ ]*+", f" {NAME}")

    def split_tokens(text: Column) -> Column:
        return split(ltrim(text), " ")

    extra_names = normalised.columns[:-1]
    return normalised.select(
        *extra_names,
        split_tokens(lower("spaced")).alias("words"),
        split_tokens(template).alias("template"),
    )


def _hash_windows(df: DataFrame) -> DataFrame:
    """Emit two rows per sliding window of ``width`` tokens, keyed by the hashes of its words and of its template."""
    last_start = size("words") - col("width") + 1
    windows = df.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    windows = windows.withColumns(
        {name: F.slice(name, "start", "width") for name in ("words", "template")}
    )
    return windows.withColumn(
        "key", explode(array(xxhash64("words"), xxhash64("template")))
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, item_windows: DataFrame, cells: int
) -> DataFrame:
    """Filter ``doc_windows``, without shuffling it, to rows whose ``key`` may be in ``item_windows``.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits in one 64-bit cell, and at
    most ``cells`` cells are broadcast. At five keys per cell, the false positive rate is about 1%.
    """
    bit_positions = [
        shiftright("key", 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    cell = pmod(shiftright("key", 6 * FILTER_BITS_PER_KEY), lit(cells))
    bloom_filter = item_windows.groupBy(cell.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (cell == col("cell")) & (mask.bitwiseAND(col("bits")) == mask)
    return doc_windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _verify_alignments(matches: DataFrame) -> DataFrame:
    """Keep alignments with consistent slots and aggregate their token coverage per document and item."""
    group_keys = ("doc_id", "item", "item_id", "item_tokens")

    def align_token(expected: Column, index: Column) -> Column:
        return struct(
            (col("item_start") + index).alias("place"),
            expected.alias("expected"),
            get("words", index).alias("found"),
            get("template", index).isin(NUMBER, UNIT, NAME).alias("is_slot"),
        )

    # An alignment has no more windows than its item, so the collected arrays are bounded by the benchmark item's size.
    offset = (col("start") - col("item_start")).alias("offset")
    tokens = array_distinct(flatten(collect_set(transform("item_words", align_token))))
    alignments = matches.groupBy(*group_keys, "row", offset).agg(tokens.alias("tokens"))
    slots = F.filter("tokens", lambda token: token["is_slot"])
    bindings = array_distinct(
        transform(slots, lambda slot: array(slot["expected"], slot["found"]))
    )
    valid_alignments = alignments.where(
        size(bindings) == size(array_distinct(slots["expected"]))
    )
    changed_position = when(col("expected") != col("found"), col("place"))
    grouped_tokens = valid_alignments.select(*group_keys, inline("tokens")).groupBy(
        *group_keys
    )
    return grouped_tokens.agg(
        size(collect_set("place")).cast("long").alias("matched_tokens"),
        size(collect_set(changed_position)).cast("long").alias("changed_slots"),
    ).drop("item")
