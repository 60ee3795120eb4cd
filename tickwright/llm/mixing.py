"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame functions.

The mix is a sequence of shards, each holding a fixed number of fixed-size blocks of words. The highest-quotient method
gives every source an integer quota of blocks in every shard. To fill the quotas, each source's documents are
concatenated in a seeded order, repeated once per epoch, and the resulting stream is split into blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.corpus import deduplicate_by_id, uniform
from tickwright.operators.joins import broadcast_if_small
from tickwright.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]*"
# Blocks are sized so that the smallest target spans at least this many, which bounds the rounding error.
MIN_BLOCKS = 500


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a `share` of all words, epoch limit, block and shard sizes, and random seed."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2_048
    shard_words: int = 16_777_216
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The allocation of documents to shards.

    `documents` lists every `doc_id` with its `size`, and the `source_size` and `target` of its source. `quotas` lists
    the number of `blocks` (of `block_words` words each) per `source` and `shard`. `placements` lists the word range
    (`first_word`, `n_words`) per `doc_id`, `shard` and `epoch`, with `is_whole` set if it covers the entire document.
    """

    documents: DataFrame
    quotas: DataFrame
    placements: DataFrame
    block_words: int


def round_robin_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(map(float, cycle))), rank % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a common level, capped by `max_epochs`.

    Each candidate level assumes that the sources which saturate first are capped and the others share the remainder.
    No candidate exceeds the true level and one equals it, so the true level is the maximum.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0)
    by_saturation = Window.orderBy(F.try_divide(cap, weight), "source")
    all_rows = by_saturation.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * config.share - F.zeroifnull(
        F.sum(cap).over(preceding_rows)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    return (
        sources.join(weights, F.col("source").eqNullSafe(F.col("weighed")), "left")
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least(cap, weight * F.max("level").over(all_rows)).cast("double"),
        )
        .withColumn(
            "source_id", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
        .select("source", "source_id", "source_size", "documents", "target")
    )


def sainte_lague(shard_targets: DataFrame) -> DataFrame:
    """Apportion each `shard`'s total (`house`) into `seats` per `source_id`, by highest target / (2 * seats + 1).

    With n sources, the cutoff quotient lies between those of exact proportional splits of house - n / 2 and
    house + n / 2. Seats above that range are guaranteed, so only about three quotients per source are generated and
    ranked, regardless of the total. Ties go to the lower `source_id`.
    """
    by_shard = Window.partitionBy("shard")
    share = F.col("target") / F.sum("target").over(by_shard)
    margin = F.count("*").over(by_shard) / 2
    seat_bounds = shard_targets.withColumns(
        {
            "certain": F.greatest(F.floor(share * (F.col("house") - margin)), F.lit(0)),
            "possible": F.ceil(share * (F.col("house") + margin)),
        }
    )
    by_quotient = by_shard.orderBy(
        (F.col("target") / (2 * F.col("held") + 1)).desc(), "source_id"
    )
    return (
        seat_bounds.withColumn("open", F.col("house") - F.sum("certain").over(by_shard))
        .withColumn("held", F.explode(F.sequence("certain", "possible")))
        .withColumn("wins", F.row_number().over(by_quotient) <= F.col("open"))
        .groupBy("shard", "source_id")
        .agg((F.min("certain") + F.count_if("wins")).alias("seats"))
    )


def _compute_quotas(sources: DataFrame, n_blocks: int, shard_blocks: int) -> DataFrame:
    """Compute the range [`first_block`, `end_block`) of each source's stream that is allocated to each shard.

    The apportionment is monotonic: a larger total never reduces a source's allocation. A shard's quota is therefore
    the difference between consecutive cumulative allocations, and every prefix of the shards is a proportional mix.
    """
    shards = F.explode(
        F.sequence(
            F.lit(0), F.lit(max(math.ceil(n_blocks / shard_blocks) - 1, 0)).cast("long")
        )
    )
    targets = sources.filter(F.col("target") > 0).select(
        "source_id", "target", shards.alias("shard")
    )
    allocated = sainte_lague(
        targets.withColumn(
            "house", F.least((F.col("shard") + 1) * shard_blocks, F.lit(n_blocks))
        )
    )
    ends = allocated.select("source_id", "shard", F.col("seats").alias("end_block"))
    starts = allocated.select(
        "source_id",
        (F.col("shard") + 1).alias("shard"),
        F.col("seats").alias("first_block"),
    )
    quotas = ends.join(starts, ["source_id", "shard"], "left").fillna(0, "first_block")
    return quotas.filter(F.col("end_block") > F.col("first_block"))


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add `starts`, each document's word offset within its source when documents are ordered by a seeded hash.

    Uses a two-level prefix sum: a source of n documents is hashed into sqrt(n) buckets (`lane`), and sizes are summed
    within buckets and then across them, so no task processes more than about sqrt(n) rows of one source.
    """
    hashed = documents.withColumn("draw", uniform("doc_id", F.lit(seed)))
    hashed = hashed.withColumn("lane", F.floor(F.col("draw") * F.sqrt("documents")))
    buckets = hashed.groupBy("source_id", "lane").agg(F.sum("size").alias("words"))
    bucket_start = F.sum("words").over(
        Window.partitionBy("source_id").orderBy("lane")
    ) - F.col("words")
    buckets = buckets.select("source_id", "lane", bucket_start.alias("before_lane"))
    offset = F.sum("size").over(
        Window.partitionBy("source_id", "lane").orderBy("draw", "doc_id")
    ) - F.col("size")
    with_offsets = hashed.withColumn("in_lane", offset).join(
        buckets, ["source_id", "lane"]
    )
    return with_offsets.withColumn("starts", F.col("before_lane") + F.col("in_lane"))


def _compute_placements(
    documents: DataFrame, quotas: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Range-join each source's documents to its quotas, using an equi-join on bins (`cell`) about one quota wide."""
    n_epochs = F.least(
        F.ceil((F.col("target") * 2 + block_words) / F.col("source_size")),
        F.lit(config.max_epochs),
    )
    doc_ranges = (
        _with_word_offsets(documents.filter(F.col("size") > 0), config.seed)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("starts", F.col("starts") + F.col("epoch") * F.col("source_size"))
        .withColumn("ends", F.col("starts") + F.col("size"))
    )
    quota_start, quota_end = (
        F.col(name) * block_words for name in ("first_block", "end_block")
    )
    quota_ranges = quotas.withColumns({"opens": quota_start, "closes": quota_end})

    def bin_index(word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.col("cell_words"))

    def explode_bins(ranges: DataFrame, start: str, end: str) -> DataFrame:
        return ranges.withColumn(
            "cell",
            F.explode(F.sequence(bin_index(F.col(start)), bin_index(F.col(end) - 1))),
        )

    quota_ranges = explode_bins(quota_ranges, "opens", "closes").select(
        "source_id", "cell", "shard", "opens", "closes"
    )
    start = F.greatest("starts", "opens")
    end = F.least("ends", "closes")
    return (
        explode_bins(doc_ranges, "starts", "ends")
        .join(quota_ranges, ["source_id", "cell"])
        .filter((start < end) & (bin_index(start) == F.col("cell")))
        .withColumns({"first_word": start - F.col("starts"), "n_words": end - start})
        .select(
            "doc_id",
            "shard",
            "epoch",
            "first_word",
            "n_words",
            (end - start == F.col("size")).alias("is_whole"),
        )
    )


def _build_plan(docs: DataFrame, weights: DataFrame, config: MixConfig) -> MixPlan:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    sources = materialize(_compute_targets(sizes, weights, config))
    min_target_expr = F.zeroifnull(F.min(F.when(F.col("target") > 0, F.col("target"))))
    n_sources, total, min_target = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("target")), min_target_expr
    ).first()
    block_words = max(1, min(config.block_words, int(min_target / MIN_BLOCKS)))
    n_blocks = round(total / block_words)
    shard_blocks = max(1, config.shard_words // block_words)

    sources = sources.withColumn(
        "cell_words",
        F.ceil(F.col("target") * shard_blocks / max(n_blocks, 1)) + block_words,
    )
    source_lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), n_sources
    )
    documents = sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
    quotas = materialize(
        _compute_quotas(sources, n_blocks, shard_blocks).join(
            source_lookup, "source_id"
        )
    )
    return MixPlan(
        documents.select("doc_id", "size", "source_size", "target"),
        quotas.selectExpr(
            "name AS source", "shard", "end_block - first_block AS blocks"
        ),
        _compute_placements(documents, quotas, block_words, config),
        block_words,
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Assign word ranges of documents to shards, given a `weight` for each `source`.

    Words are delimited by ASCII whitespace. A target is capped at `max_epochs` times its source's size, and the excess
    is redistributed by weight. Only document sizes are shuffled, and the mix is deterministic given the rows and seed.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and a source with
    multiple weights uses the maximum. A null or blank text has size 0 and is never placed. Null and duplicate ids are
    handled by `deduplicate_by_id`. Columns other than `doc_id`, `text` and `source` are ignored.
    """
    return _build_plan(
        deduplicate_by_id(docs.select("doc_id", "text", "source")), weights, config
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix, returning one row per `plan_mix` placement joined with the document's columns.

    A document that crosses a quota boundary is split there, and `text` holds only the placed words. Documents without
    a placement are dropped. Input columns with the same names as placement columns are replaced.
    """
    docs = deduplicate_by_id(docs)
    placements = _build_plan(docs, weights, config).placements
    words = F.regexp_extract_all("text", F.lit(WORD + SPACES), 0)
    text_slice = F.array_join(
        F.slice(
            words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        ),
        "",
    )
    joined = docs.drop(*placements.columns[1:]).join(placements, "doc_id")
    return joined.withColumn(
        "text", F.when(F.col("is_whole"), F.col("text")).otherwise(text_slice)
    )
