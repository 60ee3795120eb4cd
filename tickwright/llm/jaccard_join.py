"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sort shingles by ascending frequency and apply prefix filtering: matching documents must share a prefix shingle.
2. Deduplicate documents with identical shingle sets, keeping the minimum id as the representative.
3. Build posting lists from the prefixes, keyed by shingle and set-size band. Group lists with the same first document
   into a neighbourhood, so near duplicates are compared once rather than once per shingle.
4. Split large neighbourhoods into blocks, where each pair of blocks is a tile. Join each tile with `set_relations`,
   emitting only a link count and one edge per document. A pair is assigned to the list of its first common shingle.
5. Merge groups from different tiles that share a document into connected components.

Counting links requires every tile. Computing only components can skip sets that are already connected, so the number
of tiles for a large group of near duplicates is linear in its size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.batches import per_text, text_ranges
from tickwright.llm.components import merge_groups
from tickwright.llm.corpus import (
    size_aware_join,
    deduplicate_by_id,
    filter_by_ids,
    with_fields,
    exclude_ids,
)
from tickwright.llm.frequencies import BUCKET_SHIFT, bucket_index, count_hash_buckets
from tickwright.llm.set_relations import Tile, prefix_length
from tickwright.llm.words import WhitespaceSplitter
from tickwright.operators.joins import join_skewed
from tickwright.session import get_parallelism
from tickwright.sources.scratch import materialize, materialized

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_SHINGLES = 500_000
# Fixed per-set overhead added to the shingle count, which bounds the number of tiny sets in a block.
SET_WEIGHT = 400

# Finds the links between each member's block and an inclusive range of blocks.
TileJoin = Callable[[DataFrame, Column, Column], DataFrame]


@dataclass
class _Shingler:
    """Converts texts to shingle sets, sorted rarest first by replacing each hash's bucket with its frequency rank."""

    width: int
    cell_ranks: np.ndarray
    splitter: WhitespaceSplitter = field(default_factory=WhitespaceSplitter)

    @classmethod
    def for_corpus(cls, docs: DataFrame, width: int) -> "_Shingler":
        splitter = WhitespaceSplitter()
        counts = count_hash_buckets(
            docs, lambda texts: np.concatenate(splitter.split(texts).shingles(width))
        )
        return cls(width, counts.argsort(kind="stable").argsort().astype(np.uint32))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            self._ordered(hashes)
            for hashes in self.splitter.split(texts).shingles(self.width)
        ]

    def _ordered(self, hashes: np.ndarray) -> np.ndarray:
        buckets = bucket_index(hashes)
        tokens = hashes ^ (
            (buckets ^ self.cell_ranks[buckets]).view(np.uint64) << BUCKET_SHIFT
        )
        tokens.sort()
        return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def _prefixes(docs: DataFrame, shingler: _Shingler, percent: int) -> DataFrame:
    """Compute `n_shingles`, the shingle set's `digest` and its `prefix` for each document."""

    def summarize_sets(texts: pa.Array) -> list[tuple]:
        return [
            (
                len(tokens),
                xxhash.xxh3_128_digest(tokens),
                tokens[: prefix_length(len(tokens), percent)].view(np.int64),
            )
            for tokens in shingler.sets(texts)
        ]

    summary = per_text(
        summarize_sets, "n_shingles long, digest binary, prefix array<long>", "text"
    )
    return with_fields(docs, summary).drop("text")


def _group_identical_sets(prefixes: DataFrame) -> DataFrame:
    """Add the minimum id (`set_id`) and count (`copies`) of documents with the same set. Empty sets are not grouped."""
    groups = prefixes.filter(F.col("n_shingles") > 0).groupBy("digest")
    groups = groups.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    joined = size_aware_join(
        prefixes, materialize(groups.filter(F.col("copies") > 1)), "digest", "left"
    )
    return (
        joined.withColumn("set_id", F.coalesce("set_id", "doc_id"))
        .fillna(1, "copies")
        .drop("digest")
    )


def _shared_prefix_entries(prefixes: DataFrame) -> DataFrame:
    """Return the `position` and `token` of every shingle that appears in more than one prefix."""
    entries = prefixes.select(
        "doc_id",
        "n_shingles",
        "copies",
        F.posexplode("prefix").alias("position", "token"),
    )
    shared_tokens = (
        entries.groupBy("token").count().filter(F.col("count") > 1).select("token")
    )
    return join_skewed(entries, shared_tokens, "token", "left_semi")


def _build_neighbourhoods(entries: DataFrame, percent: int) -> DataFrame:
    """Return the members of each neighbourhood (`hood`), with the `positions` of their shingles in its posting lists.

    Size bands are just wide enough that linked sets fall in the same or adjacent bands. A set is `indexed` in its own
    band, and also probes the one below.
    """
    size = F.col("n_shingles")
    size_band = F.floor(F.log(size) / (math.log(100 / percent) + 1e-6))
    entries = entries.withColumn(
        "indexed", F.explode(F.array(F.lit(True), F.lit(False)))
    ).withColumns(
        {
            "band": F.when(F.col("indexed"), size_band).otherwise(size_band - 1),
            "reach": F.expr(
                f"(n_shingles - position) * {100 + percent} div {percent} - n_shingles"
            ),
        }
    )
    in_index_prefix = F.col("indexed") & (F.col("reach") >= size)
    postings = entries.groupBy("token", "band").agg(
        F.min(F.when(in_index_prefix, F.col("doc_id"))).alias("hood"),
        F.min(F.when(in_index_prefix, size)).alias("least_size"),
        F.max(F.when(in_index_prefix, F.col("reach"))).alias("greatest_reach"),
        F.count("*").alias("length"),
    )
    return (
        join_skewed(
            entries,
            postings.filter((F.col("length") > 1) & F.col("hood").isNotNull()),
            ["token", "band"],
        )
        .filter(
            (size <= F.col("greatest_reach")) & (F.col("reach") >= F.col("least_size"))
        )
        .groupBy("hood", "doc_id", "n_shingles", "copies", "indexed")
        .agg(F.collect_list("position").alias("positions"))
    )


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + SET_WEIGHT)


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add each member's `block` and its neighbourhood's number of `blocks`, dropping single-member neighbourhoods."""
    hoods = members.groupBy("hood").agg(
        F.count("*").alias("count"),
        F.ceil(_total_weight() / block_shingles).alias("blocks"),
    )
    members = size_aware_join(
        members, materialize(hoods.filter(F.col("count") > 1).drop("count")), "hood"
    )
    return members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _join_tile(
    rows: pa.Table, across_blocks: bool, shingler: _Shingler, percent: int
) -> pa.Table:
    """For each linked set in a tile, return the number of linked documents and the minimum id in its component."""
    texts = rows["text"].combine_chunks()
    sets = [
        tokens for chunk in text_ranges(texts) for tokens in shingler.sets(texts[chunk])
    ]
    order = np.lexsort((rows["doc_id"].to_numpy(), [len(tokens) for tokens in sets]))
    ids, copies, blocks, indexed = (
        rows[name].to_numpy()[order]
        for name in ("doc_id", "copies", "block", "indexed")
    )
    tile = Tile([sets[row] for row in order], indexed, percent)

    candidates = {}
    for probe in range(1, len(order)):
        hits, first_common_pos = tile.candidates(probe)
        in_neighbourhood = np.zeros(tile.sizes[probe], bool)
        in_neighbourhood[rows["positions"][order[probe]].values.to_numpy()] = True
        hits = hits[
            in_neighbourhood[first_common_pos]
            & ((blocks[hits] != blocks[probe]) == across_blocks)
        ]
        if len(hits):
            candidates[probe] = hits

    links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for probe, matches in tile.answers(candidates):
        links[probe] += copies[matches].sum()
        links[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"set_id": ids, "root": roots, "links": links}).filter(links > 0)


def _join_tiles(members: DataFrame, shingler: _Shingler, percent: int) -> DataFrame:
    """Join each tile formed by a member's `block` and an `other` block (possibly the same) in its neighbourhood."""

    def join_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _join_tile(rows, key[1] != key[2], shingler, percent)

    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    tiles = members.select(
        "hood", *block_pair, "block", "doc_id", "copies", "indexed", "positions", "text"
    )
    tiles = tiles.repartition(
        get_parallelism(members.sparkSession), "hood", "low", "high"
    )
    return tiles.groupBy("hood", "low", "high").applyInArrow(
        join_group, "set_id long, root long, links long"
    )


def _merge_tile_components(edges: DataFrame) -> DataFrame:
    """Return each linked `set_id` with its `component` and its total `links` across all tiles."""
    linked = edges.groupBy("set_id").agg(
        F.collect_set("root").alias("roots"), F.sum("links").alias("links")
    )
    linked = materialize(linked).withColumn("node", F.array_min("roots"))
    merged = merge_groups(
        linked.select("node", F.explode(F.array_remove("roots", F.col("node"))))
    )
    component = F.coalesce("component", "node").alias("component")
    return size_aware_join(linked, merged, "node", "left").select(
        "set_id", component, "links"
    )


def _find_components(
    members: DataFrame, join_tiles: TileJoin, block_shingles: int
) -> DataFrame:
    """Return each linked `set_id` with its `component`, without joining every tile.

    The first pass joins each block with itself and adjacent blocks, which connects a group of near duplicates. Any link
    that can still change a component has an endpoint outside its neighbourhood's `main` component, the largest by
    weight. The second pass assigns those outliers to separate blocks and joins them with every block.
    """
    block, last = F.col("block"), F.col("blocks") - 1
    initial = _merge_tile_components(
        join_tiles(members, F.greatest(block - 1, F.lit(0)), F.least(block + 1, last))
    )
    pending = size_aware_join(
        members.filter(last > 1),
        initial.selectExpr("set_id AS doc_id", "component"),
        "doc_id",
        "left",
    )
    pending = materialize(
        pending.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_weights = pending.groupBy("hood", "component").agg(
        _total_weight().alias("weight")
    )
    hoods = component_weights.groupBy("hood").agg(
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    disconnected = materialize(hoods.filter(F.col("stray_blocks") > 0))
    if disconnected.isEmpty():
        return initial

    is_outlier = F.col("component") != F.col("main")
    outlier_blocks = F.col("stray_blocks")
    id_hash = F.xxhash64("doc_id")
    new_block = F.when(is_outlier, F.pmod(id_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(id_hash, "main_blocks")
    )
    last_block = (
        F.when(is_outlier, outlier_blocks + F.col("main_blocks")).otherwise(
            outlier_blocks
        )
        - 1
    )
    edges = join_tiles(
        size_aware_join(pending, disconnected, "hood").withColumn("block", new_block),
        F.lit(0),
        last_block,
    )
    return _merge_tile_components(
        edges.unionByName(initial.withColumnRenamed("component", "root"))
    )


def _join(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    block_shingles: int,
    count_links: bool = True,
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shingler = _Shingler.for_corpus(docs, shingle_words)
    with materialized(_prefixes(docs, shingler, percent)) as prefixes:
        grouped = _group_identical_sets(prefixes)
        sets = materialize(grouped.drop("prefix"))
        with materialized(
            _shared_prefix_entries(grouped.filter(F.col("doc_id") == F.col("set_id")))
        ) as entries:
            members = materialize(_build_neighbourhoods(entries, percent))

    def join_tiles(blocks: DataFrame, first: Column, last: Column) -> DataFrame:
        with_texts = blocks.join(filter_by_ids(docs, blocks), "doc_id")
        return _join_tiles(
            with_texts.withColumn("other", F.explode(F.sequence(first, last))),
            shingler,
            percent,
        )

    members = _assign_blocks(members, block_shingles)
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component", "set_id").alias("component_id"),
    ]
    if count_links:
        linked = _merge_tile_components(
            join_tiles(members, F.lit(0), F.col("blocks") - 1)
        )
        columns.append((F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"))
    else:
        linked = _find_components(members, join_tiles, block_shingles)
    return size_aware_join(sets, linked, "set_id", "left").select(*columns)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (the minimum id in its connected component) and `n_links`.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least `min_percent`; shingles are compared by 64-bit hashes. `n_links` counts the other
    documents linked to each one, including exact duplicates. A task holds about two blocks of `block_shingles`; this
    setting does not affect results. Disabling `count_links` omits `n_links` and computes the same components much more
    cheaply when groups are large.

    A text with fewer than `shingle_words` words is one shingle. A null or blank text has no shingles and no links.
    Null and duplicate ids are handled by `deduplicate_by_id`. Columns other than `doc_id` and `text` are ignored.
    """
    return _join(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        min_percent,
        block_shingles,
        count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the minimum id in each `jaccard_join` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = _join(docs, shingle_words, min_percent, BLOCK_SHINGLES)
    return exclude_ids(
        docs,
        materialize(
            components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
        ),
    )
