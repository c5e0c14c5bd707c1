"""Near-duplicate detection using an exact Jaccard self-join on word shingles with adaptive prefix filtering.

1. Count shingles across the corpus and sort each document's shingles by ascending frequency. Prune documents whose
   prefix contains only shingles unique to them, since they cannot match. Deduplicate identical sets.
2. Send each set to the *route* (shuffle key) of every token in its minimal prefix, so similar sets are always
   co-located. Tokens of a duplicated text mostly share a route, so a set is replicated a few times, not once per token.
3. Split routes into size-bounded *tiles* and run ``prefix_join`` on each. A tile emits only the edges needed to
   connect each group, never all pairs.
4. In a multi-tile route, some pairs have not been compared. A few pivot sets are replicated to every tile, which
   connects large groups. A second tiled pass then compares only sets that still share a prefix token with another
   component. No connection is missed, and the cost of a large near-duplicate group is linear in its size.

``jaccard_join`` returns every similar pair, so it compares all chunk pairs of a route in step 3.
Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.functions.columns import named
from paysieve.llm.census import BLOCK_BYTES, DocumentBlocks, decode_fingerprint_counts
from paysieve.llm.components import connected_components
from paysieve.llm.prefix_join import (
    TokenSet,
    choose_matches,
    min_overlap,
    similar_pairs,
    spanning_links,
)
from paysieve.llm.text import Words, sanitised_text, text_slices
from paysieve.operators.joins import skew_aware_lookup_join
from paysieve.workspace import scratch, stored

PIVOTS_PER_ROUTE = 8
SETS_PER_TILE = 512
LINKS_PER_BATCH = 10_000
TILE_KEY_COLUMNS = ("route", "row", "column")
SET_COLUMNS = ("n_shingles", "tokens", "prefix", "matches", "routes")
PROFILE_FIELDS = "doc_id long, n_shingles long, digest binary, tokens binary, prefix array<long>, matches int, routes array<long>"
PAIR_FIELDS = (
    "ends array<struct<label: long, digest: binary, copies: long>>, jaccard double"
)


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width in words and minimum Jaccard similarity. The byte sizes affect task sizing only, not results."""

    width: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("width must be positive and threshold in (0, 1]")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair that is exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JoinResult(NamedTuple):
    """Similar ``pairs`` of distinct shingle sets, and the document-to-set mapping in ``members``."""

    pairs: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JoinResult:
    """Find all similar pairs of distinct shingle sets, representing each set by its smallest ``doc_id``.

    ``pairs`` has ``left_id``, ``right_id`` (>= ``left_id``) and ``jaccard``. ``members`` has one row per input row:
    ``doc_id``, ``representative`` and ``n_links``, the number of other similar rows, including exact duplicates.
    Edge cases follow ``near_duplicate_groups``, except that rows with the same ``doc_id`` are counted separately.

    The pair count is quadratic in group size; ``near_duplicate_groups`` avoids enumerating all pairs.
    """
    with scratch(docs.sparkSession):
        profiles, sets, members = _route_sets(docs, settings)
        assignments = _assign_chunk_pair_tiles(
            members, _hash_bucket(col("chunks"), "chunk"), col("chunks")
        )
        pairs = _map_tiles(
            assignments,
            sets,
            partial(_tile_pairs, settings.ratio),
            PAIR_FIELDS,
            "digest",
            "copies",
            "routes",
        )
        pairs, endpoints = stored(pairs, "set-pairs"), col("ends")

        exploded = pairs.select(
            (endpoints[0]["copies"] + endpoints[1]["copies"]).alias("both"),
            inline(endpoints),
        )
        neighbour_counts = exploded.groupBy("digest").agg(
            F.sum(col("both") - col("copies")).alias("partners")
        )
        set_stats = sets.select("digest", "label", "copies").join(
            neighbour_counts, "digest", "left"
        )
        candidate_docs = skew_aware_lookup_join(
            profiles.select("doc_id", "digest"),
            stored(set_stats, "linked-sets"),
            "digest",
            "copies",
        )
        n_links = col("copies") - 1 + coalesce("partners", lit(0))
        candidate_docs = candidate_docs.select(
            "doc_id", col("label").alias("representative"), n_links.alias("n_links")
        )
        pruned_docs = profiles.where(col("digest").isNull()).select(
            "doc_id", "doc_id", lit(0)
        )
        id_cols = array_min(endpoints["label"]).alias("left_id"), array_max(
            endpoints["label"]
        ).alias("right_id")
        return JoinResult(
            stored(pairs.select(*id_cols, "jaccard"), "pairs", is_result=True),
            stored(candidate_docs.union(pruned_docs), "members", is_result=True),
        )


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each input row.

    ASCII letters are lower-cased. A text shorter than the shingle width yields one shingle; a null or wordless text
    yields none and matches nothing. Rows with the same ``doc_id`` form a single node. A row with a null ``doc_id``
    matches nothing and has a null component. Empty input returns an empty result.
    """
    with scratch(docs.sparkSession):
        profiles, sets, members = _route_sets(docs, settings)
        doc_labels = skew_aware_lookup_join(
            profiles.select("doc_id", "digest"),
            sets.select("digest", "label", "copies"),
            "digest",
            "copies",
        )
        edges = _join_tiles(_assign_initial_tiles(members), sets, settings).union(
            doc_labels.select("doc_id", "label")
        )
        components = connected_components(edges)

        multi_tile_digests = members.where(col("chunks") > 1).select("digest")
        assignments = _assign_cross_component_tiles(
            sets.join(multi_tile_digests, "digest", "left_semi"), components, settings
        )
        cross_component_edges = stored(
            _join_tiles(assignments, sets, settings), "links"
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(components.union(cross_component_edges))

        grouped = profiles.join(components, col("doc_id") == col("node"), "left")
        component_id = coalesce("component", "doc_id").alias("component_id")
        return stored(
            grouped.select("doc_id", "n_shingles", component_id),
            "near-duplicates",
            is_result=True,
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Ties on ``doc_id`` are broken by ascending text. Rows with a null ``doc_id`` are deduplicated by exact text.
    """
    groups = near_duplicate_groups(docs, settings)
    duplicate_keys = groups.where(col("doc_id") != col("component_id")).select(
        col("doc_id").alias("key")
    )
    dedup_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("key")
    retained = docs.select(
        dedup_key, struct(*map(named, docs.columns)).alias("row")
    ).join(duplicate_keys, "key", "left_anti")
    window = Window.partitionBy("key").orderBy(asc_nulls_last("row.text"))
    return (
        retained.withColumn("place", row_number().over(window))
        .where(col("place") == 1)
        .select("row.*")
    )


def _route_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document profiles, the deduplicated candidate sets, and the members of each route."""
    blocks = DocumentBlocks.of(docs, sanitised_text(), block_bytes=settings.block_bytes)
    shingle_counts = blocks.census(partial(_shingle_sets, settings.width))
    profiles = blocks.beside(
        shingle_counts,
        partial(_build_profiles, settings),
        StructType.fromDDL(PROFILE_FIELDS),
    )
    profiles = stored(profiles, "shingle-profiles")
    by_digest = profiles.where(col("digest").isNotNull()).groupBy("digest")
    sets = by_digest.agg(
        F.min("doc_id").alias("label"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in SET_COLUMNS],
    )
    weight = octet_length("tokens") + settings.tile_bytes // SETS_PER_TILE
    sets = stored(sets.withColumn("weight", weight), "shingle-sets")

    members = sets.select("digest", "label", "weight", explode("routes").alias("route"))
    route_stats = members.groupBy("route").agg(
        count("*").alias("members"),
        _chunk_count(col("weight"), settings).alias("chunks"),
    )
    route_stats = stored(route_stats.where(col("members") > 1), "routes")
    return (
        profiles,
        sets,
        skew_aware_lookup_join(members, route_stats, "route", "members"),
    )


def _shingle_sets(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text in a block, and the row index of each hash."""
    words = Words.of(pc.ascii_lower(block["text"].combine_chunks()))
    is_start = words.words_left() >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    shingles = words.window_hashes(width)[is_start]
    row_indices = words.owners[is_start]
    for doc_shingles in np.split(
        shingles, np.searchsorted(row_indices, np.arange(1, len(block)))
    ):
        doc_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[is_first], row_indices[is_first]


def _build_profiles(settings: JoinSettings, block: pa.Table, census: pa.Table) -> dict:
    """Build each document's shingle profile. Documents with too few shared shingles to match get only id and size."""
    shingles, row_indices = _shingle_sets(settings.width, block)
    frequencies, routes = decode_fingerprint_counts(shingles, census)
    sizes = np.bincount(row_indices, minlength=len(block))
    shared_indices = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(row_indices[shared_indices], np.arange(len(block) + 1))
    prefix_lengths = np.diff(offsets) - min_overlap(sizes, settings.ratio) + 1

    columns = {
        name: [None] * len(block)
        for name in ("digest", "tokens", "prefix", "matches", "routes")
    }
    for row in np.flatnonzero(
        (prefix_lengths > 0) & (sizes > 0) & block["doc_id"].is_valid().to_numpy()
    ):
        token_indices = shared_indices[offsets[row] : offsets[row + 1]]
        token_indices = token_indices[
            np.argsort(frequencies[token_indices], kind="stable")
        ]
        start = np.searchsorted(row_indices, row)
        columns["digest"][row] = xxhash.xxh3_128_digest(
            shingles[start : start + sizes[row]]
        )
        columns["tokens"][row] = shingles[token_indices].tobytes()
        columns["prefix"][row] = shingles[token_indices[: prefix_lengths[row]]].view(
            np.int64
        )
        columns["matches"][row] = choose_matches(
            frequencies[token_indices], prefix_lengths[row]
        )
        columns["routes"][row] = np.unique(routes[token_indices[: prefix_lengths[row]]])
    return {"doc_id": block["doc_id"], "n_shingles": sizes} | columns


def _chunk_count(weight: Column, settings: JoinSettings) -> Column:
    return ceil(coalesce(F.sum(weight), lit(0)) / settings.tile_bytes)


def _hash_bucket(n_buckets: Column, salt: str) -> Column:
    return pmod(xxhash64("digest", "route", lit(salt)), n_buckets)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each route member to one tile, replicating about ``PIVOTS_PER_ROUTE`` members to all the route's tiles."""
    all_chunks = sequence(lit(0).cast("long"), col("chunks") - 1)
    is_pivot = _hash_bucket(col("members"), "visitor") < PIVOTS_PER_ROUTE
    chunks = when(is_pivot, all_chunks).otherwise(
        array(_hash_bucket(col("chunks"), "chunk"))
    )
    assignments = members.select(
        "digest", "label", "route", explode(chunks).alias("chunk")
    )
    return assignments.withColumns({"row": col("chunk"), "column": col("chunk")})


def _assign_cross_component_tiles(
    sets: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign tiles so that any two sets in different components with a common prefix token are co-located.

    Each token is routed to its dominant component, the one in which it occurs most often. Chunks from the other
    components (``guests``) are paired with each other and with the dominant component's chunks (``hosts``). Sets
    within the dominant component are never paired.
    """
    labelled = sets.join(components, col("label") == col("node"), "left")
    labelled = labelled.select(
        "digest", "weight", "prefix", coalesce("component", "label").alias("label")
    )
    postings = stored(labelled, "crowded-sets").select(
        "digest", "weight", "label", explode("prefix").alias("token")
    )
    counts_by_token = postings.groupBy("token", "label").count().groupBy("token")
    dominant = counts_by_token.agg(
        F.max(struct("count", "label"))["label"].alias("route"),
        F.sum("count").alias("holders"),
        count("*").alias("labels"),
    )
    shared_tokens = stored(dominant.where(col("labels") > 1), "contested-tokens")
    members = skew_aware_lookup_join(
        postings, shared_tokens, "token", "holders"
    ).select("digest", "weight", "label", "route")
    members = stored(members.distinct(), "contested-sets")

    is_dominant = col("label") == col("route")
    route_stats = members.groupBy("route").agg(
        count("*").alias("members"),
        _chunk_count(when(~is_dominant, col("weight")), settings).alias("guests"),
        _chunk_count(when(is_dominant, col("weight")), settings).alias("hosts"),
    )
    non_dominant = col("guests")
    dominant = col("hosts")
    chunk = when(is_dominant, non_dominant + _hash_bucket(dominant, "chunk")).otherwise(
        _hash_bucket(non_dominant, "chunk")
    )
    n_paired_chunks = when(is_dominant, non_dominant).otherwise(non_dominant + dominant)
    return _assign_chunk_pair_tiles(
        skew_aware_lookup_join(members, route_stats, "route", "members"),
        chunk,
        n_paired_chunks,
    )


def _assign_chunk_pair_tiles(
    members: DataFrame, chunk: Column, n_paired_chunks: Column
) -> DataFrame:
    """Assign each route member to the tiles pairing its ``chunk`` with each of the first ``n_paired_chunks`` chunks."""
    paired_chunk = explode(sequence(lit(0).cast("long"), n_paired_chunks - 1)).alias(
        "partner"
    )
    assignments = members.select(
        "digest", "label", "route", chunk.alias("chunk"), paired_chunk
    )
    return assignments.withColumns(
        {"row": least("chunk", "partner"), "column": greatest("chunk", "partner")}
    )


def _join_tiles(
    assignments: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    return _map_tiles(
        assignments,
        sets,
        partial(_tile_links, settings.ratio),
        "node long, component long",
    )


class _Tile(NamedTuple):
    """A tile's ``rows`` and their token ``sets``. In a two-chunk tile, the second chunk starts at index ``split``."""

    rows: list[dict]
    sets: list[TokenSet]
    split: int


def _map_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    tile_fn: Callable[[_Tile], Iterable[dict]],
    schema_ddl: str,
    *extra_cols: str,
) -> DataFrame:
    """Join the sets, including ``extra_cols``, to their tile assignments and apply ``tile_fn`` to each tile."""
    set_cols = ("n_shingles", "tokens", size("prefix").alias("prefix"), "matches")
    tiled = assignments.join(
        sets.select("digest", "copies", "routes", *set_cols), "digest"
    )
    tiled = tiled.select(
        *TILE_KEY_COLUMNS,
        "chunk",
        "label",
        "n_shingles",
        "tokens",
        "prefix",
        "matches",
        *extra_cols,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(
            (edge for tile in _iter_tiles(batches) for edge in tile_fn(tile)),
            LINKS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(edges), arrow_schema)

    return (
        tiled.repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, "chunk")
        .mapInArrow(process_partition, schema_ddl)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[_Tile]:
    def to_token_set(row: dict) -> TokenSet:
        tokens = np.frombuffer(row["tokens"], np.int64)
        return TokenSet(
            row["label"], row["n_shingles"], tokens, row["prefix"], row["matches"]
        )

    partition_rows = (
        row
        for batch in text_slices(batches, column="tokens")
        for row in batch.to_pylist()
    )
    for (_, left_chunk, right_chunk), rows in groupby(
        partition_rows, itemgetter(*TILE_KEY_COLUMNS)
    ):
        rows = list(rows)
        split = sum(row["chunk"] < right_chunk for row in rows)
        if split or left_chunk == right_chunk:
            yield _Tile(rows, list(map(to_token_set, rows)), split)


def _tile_links(threshold: Fraction, tile: _Tile) -> Iterator[dict]:
    return (
        {"node": node, "component": root}
        for node, root in spanning_links(tile.sets, threshold, tile.split)
    )


def _tile_pairs(threshold: Fraction, tile: _Tile) -> Iterator[dict]:
    """Yield a tile's similar pairs. Sets that share several routes are compared only on the lowest one."""
    prior_routes = [
        {route for route in row["routes"] if route < row["route"]} for row in tile.rows
    ]
    pairs = similar_pairs(
        tile.sets,
        threshold,
        tile.split,
        lambda i, j: prior_routes[i].isdisjoint(prior_routes[j]),
    )
    return (
        {"ends": [tile.rows[i], tile.rows[j]], "jaccard": jaccard}
        for i, j, jaccard in pairs
    )
