"""Weighted mixing of data sources into shards of fixed-length blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import prevent_inlining
from tablewright.llm.words import splitmix64
from tablewright.runtime import (
    collect_tuples,
    create_local_dataframe,
    repartition_if_small,
    target_task_count,
)
from tablewright.sources.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
MAX_SOURCES = 100_000
MIX_POSITION_COL = "mix_position"


@dataclass(frozen=True)
class MixturePlan:
    """A data mixture plan that references texts by ``row_key`` instead of storing them.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every input row.
    ``spans`` maps word ranges to each ``slot`` of each ``shard``: ``n_words`` words starting at ``first_word`` of the
    document are placed at ``block_offset``, in the given ``epoch`` of its source. ``mix_position`` is a global sort
    key that orders spans by shard, slot and offset within the slot.
    """

    documents: DataFrame
    spans: DataFrame


def _row_key() -> Column:
    """Return a hash key that distinguishes rows even with null or duplicate ids and orders them pseudorandomly."""
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("text"))))
    )


def allocate_with_caps(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally among the other entries."""
    allocations = [Fraction(0)] * len(weights)
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: caps[index] / exact_weights[index]
    ):
        allocations[index] = min(
            Fraction(caps[index]), total * exact_weights[index] / remaining_weight
        )
        total = total - allocations[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return allocations


def draw_source_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts for all preceding shards combined and for ``shard`` itself.

    A multinomial draw, weighted by each source's remaining slots, fills the first half of the shards, and the second
    half gets the remainder. This repeats within the half containing ``shard``. Counts above a quota are resampled,
    so totals are exact. Each draw is seeded by its shard range, so shards can be computed independently.
    """
    prior_counts = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = math.ceil(quotas.sum() / shard_blocks)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        sampled = np.zeros_like(quotas)
        while open_slots := (mid - low) * shard_blocks - sampled.sum():
            capacity = counts - sampled
            sampled += np.minimum(
                rng.multinomial(open_slots, capacity / capacity.sum()), capacity
            )
        if shard < mid:
            high, counts = mid, sampled
        else:
            low = mid
            prior_counts = prior_counts + sampled
            counts = counts - sampled
    return prior_counts, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index in ``[0, size)`` through a keyed pseudorandom permutation, without a lookup table.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - 1
    pending = np.ones(len(values), bool)
    while pending.any():
        left, right = values >> half_bits, values & mask
        for round_index in range(4):
            left, right = (
                right,
                left ^ splitmix64(keys + (right << 2 | round_index)) & mask,
            )
        values = np.where(pending, left << half_bits | right, values)
        pending = values >= sizes
    return values.astype(np.int64)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size_ratio: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> MixturePlan:
    """Plan a weighted mixture of ``size_ratio`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``).

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others. A source's
    documents are concatenated and split into blocks of ``block_words`` words. Each shard samples how many of its
    ``shard_blocks`` slots go to each source. In every epoch, a source's slots follow a new permutation of its full
    blocks, with the trailing partial block last. Its final slot is truncated to match the target word count exactly.
    The plan is deterministic for the given rows and seed, regardless of row order or partitioning. Per-source totals
    are collected to the driver, so an error is raised if the source count exceeds ``max(max_sources, len(weights))``.

    Text is tokenized on ASCII whitespace. Null or blank texts have size 0 and are never sampled, and long texts span
    multiple blocks. Null is a valid source, and sources without a weight contribute nothing. All rows count,
    including duplicates and rows with null ids. Other columns are ignored. Empty input returns an empty plan.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    doc_sizes = checkpoint(
        texts.select(
            "doc_id", "source", _row_key().alias("row_key"), word_count.alias("size")
        )
    )

    totals = doc_sizes.groupBy("source").sum("size").orderBy("source")
    totals = collect_tuples(
        totals, "sources for max_sources", max(max_sources, len(weights))
    )
    names = [name for name, _ in totals]
    sizes = [n_words for _, n_words in totals]
    caps = [max_epochs * n_words for n_words in sizes]
    targets = allocate_with_caps(
        Fraction(size_ratio) * sum(sizes),
        [weights.get(name, 0) for name in names],
        caps,
    )
    sources = create_local_dataframe(
        spark,
        zip(range(len(names)), names, sizes, map(float, targets)),
        f"source_no long, name {doc_sizes.schema['source'].dataType.simpleString()}, source_size long, target double",
    )

    # Compute prefix sums in two levels, over 4,096 buckets per source, to avoid shuffling a whole source to one task.
    with_sources = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    bucketed = with_sources.withColumn(
        "bucket", F.substring(F.hex("row_key"), 1, 3)
    ).drop("name")
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding_frame.partitionBy("source_no").orderBy("bucket")
    preceding_rows = preceding_frame.partitionBy("source_no", "bucket").orderBy(
        "row_key"
    )
    bucket_sizes = bucketed.groupBy("source_no", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_sizes.select(
        "source_no",
        "bucket",
        F.zeroifnull(F.sum("size").over(preceding_buckets)).alias("base"),
    )
    doc_offsets = checkpoint(
        bucketed.join(bucket_offsets, ["source_no", "bucket"])
        .withColumn(
            "start", F.col("base") + F.zeroifnull(F.sum("size").over(preceding_rows))
        )
        .drop("base", "bucket")
    )

    source_words = np.array(sizes, np.int64)
    target_words = np.array([round(target) for target in targets], np.int64)
    full_blocks = source_words // block_words
    slots_per_epoch = -(-source_words // block_words)
    full_epochs, last_epoch_words = np.divmod(target_words, np.maximum(source_words, 1))
    quotas = full_epochs * slots_per_epoch + -(-last_epoch_words // block_words)
    source_keys = np.random.default_rng(seed).integers(
        1 << 63, size=len(names), dtype=np.uint64
    )

    def assign_shard_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            prior_counts, counts = draw_source_counts(quotas, shard, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            index_in_source = (
                np.arange(len(source))
                + (prior_counts - np.cumsum(counts) + counts)[source]
            )
            epoch, index_in_epoch = np.divmod(index_in_source, slots_per_epoch[source])
            keys = splitmix64(source_keys[source] + epoch.astype(np.uint64))
            block = index_in_epoch.copy()
            is_full = index_in_epoch < full_blocks[source]
            block[is_full] = permute(
                index_in_epoch[is_full], full_blocks[source][is_full], keys[is_full]
            )
            epoch_words = np.where(
                epoch < full_epochs[source],
                source_words[source],
                last_epoch_words[source],
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": block,
                    "slot_words": np.minimum(
                        block_words, epoch_words - index_in_epoch * block_words
                    ),
                }
            )

    n_shards = math.ceil(quotas.sum() / shard_blocks)
    slots = spark.range(
        n_shards, numPartitions=max(1, min(n_shards, target_task_count(spark)))
    ).mapInArrow(
        assign_shard_slots,
        "shard long, slot long, source_no long, epoch long, block long, slot_words long",
    )

    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_words
    doc_blocks = F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)
    )
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + F.col("slot_words"))
    # Force a sort-merge join: Spark estimates the size of slots from the shard count and would otherwise broadcast it.
    spans = (
        doc_offsets.filter(F.col("size") > 0)
        .withColumn("block", F.explode(doc_blocks))
        .join(slots.hint("merge"), ["source_no", "block"])
        .filter(span_end > span_start)
        .withColumns(
            {"block_offset": span_start - block_start, "first_word": span_start - start}
        )
        .withColumn("n_words", span_end - span_start)
        .withColumn(
            MIX_POSITION_COL,
            (F.col("shard") * shard_blocks + F.col("slot")) * block_words
            + F.col("block_offset"),
        )
    )
    sampled_word_counts = spans.groupBy("row_key", "start").agg(
        F.sum("n_words").alias("taken")
    )
    documents = doc_offsets.join(
        sampled_word_counts, ["row_key", "start"], "left"
    ).fillna({"taken": 0})
    return MixturePlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        spans.drop("source_no", "source_size", "target", "slot_words"),
    )


def build_packed_blocks(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Pack the ``docs`` used to build ``plan`` into training blocks: ``shard``, ``slot``, ``source`` and ``words``.

    Null or blank texts are excluded, long texts span multiple blocks, and duplicate rows each contribute their words.
    Null sources are preserved. Other columns are ignored. An empty plan returns an empty result.
    """
    texts = docs.select(_row_key().alias("row_key"), "text").dropDuplicates(["row_key"])
    span = F.struct("shard", "slot", "source", "block_offset", "first_word", "n_words")
    spans_by_doc = plan.spans.groupBy("row_key").agg(
        F.collect_list(span).alias("spans")
    )
    words = F.slice(
        "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
    ).alias("words")
    return (
        texts.join(spans_by_doc, "row_key")
        .select(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"), "spans"
        )
        .select("words", F.inline("spans"))
        .select(
            "shard", "slot", "source", F.struct("block_offset", words).alias("piece")
        )
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(F.sort_array(F.collect_list("piece"))["words"]).alias("words"))
    )


def build_mixed_documents(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Apply ``plan`` to the ``docs`` used to build it, returning one row per span with its ``mix_position``.

    Sorting by ``mix_position`` orders the rows by shard and slot. Text is unchanged if the span covers the whole
    document; otherwise it holds the span's words with their original whitespace, so it is always contiguous.

    Null or blank texts produce no rows, long texts produce one row per block, and duplicate rows are emitted
    separately. Other columns are passed through, except for an existing ``mix_position``, which is replaced. An empty
    plan returns an empty result.
    """
    rows = docs.drop(MIX_POSITION_COL).select(
        _row_key().alias("row_key"), F.struct("*").alias("row")
    )
    span = F.struct("first_word", "n_words", MIX_POSITION_COL).cast(
        "struct<first: int, length: int, position: long>"
    )
    spans_by_doc = plan.spans.groupBy("row_key", "start").agg(
        F.collect_list(span).alias("spans"),
        (F.min("n_words") < F.max("size")).alias("is_cut"),
    )

    def build_span_row(span: Column) -> Column:
        span_text = F.array_join(
            F.slice("words", span["first"] + 1, span["length"]), ""
        )
        row = F.col("row").withField("text", F.coalesce(span_text, "row.text"))
        return row.withField(MIX_POSITION_COL, span["position"])

    words = F.when(
        F.col("is_cut"),
        F.regexp_extract_all("row.text", F.lit(WORD_AND_SPACE_PATTERN), 0),
    )
    sampled_docs = (
        rows.dropDuplicates(["row_key"])
        .join(spans_by_doc, "row_key")
        .withColumn("words", prevent_inlining(words))
    )
    return sampled_docs.select(F.inline(F.transform("spans", build_span_row)))


def assign_round_robin_weights(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_sources: int = MAX_SOURCES,
) -> dict[str | None, float]:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last.

    Sources are collected to the driver, so an error is raised if there are more than ``max_sources``.
    """
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    names = collect_tuples(sources, "sources for max_sources", max_sources)
    return {name: weight for (name,), weight in zip(names, cycle(weights))}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the corpus to 150% of its word count (max two epochs per source) and return each document's contribution."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = mix_sources(
        docs, assign_round_robin_weights(docs), size_ratio=1.5, max_epochs=2
    )
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
