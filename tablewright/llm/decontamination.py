"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages."""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.words import hash_words, slice_text_batches, rolling_hashes
from tablewright.operators.joins import salted_join
from tablewright.runtime import repartition_if_small
from tablewright.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Maximum number of 64-bit slots in the seed Bloom filter. Larger benchmarks send more false positives to the join.
MAX_FILTER_SLOTS = 1 << 22
# A seed that occurs in more items than this is boilerplate, such as "which of the following is".
BOILERPLATE_ITEM_THRESHOLD = 8
# Items with fewer words than this occur by chance, so they only count when they match the entire document.
MIN_WORDS_INSIDE = 3
# Scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

TILE_TYPE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", "")


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _normalize_words,
    )


def _bloom_filter_bits(
    seeds: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each seed to one slot and four bits in a blocked Bloom filter. ``n_slots`` must be a power of two."""
    bits = np.zeros_like(seeds)
    for shift in (8, 14, 20, 26):
        bits |= np.uint64(1) << (seeds >> shift & 63)
    return (seeds >> 32 & n_slots - 1).view(np.int64), bits.view(np.int64)


def _hash_contiguous_windows(
    words: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and Karp-Rabin hashes of all ``length``-word windows with consecutive positions."""
    hashes = rolling_hashes(words, length)
    starts = np.flatnonzero(
        positions[length - 1 :] - positions[: len(hashes)] == length - 1
    )
    return starts, hashes[starts]


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, doc_positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, doc_start, length)`` tiles from running Karp-Rabin greedy string tiling (Wise, 1993).

    Each iteration uses binary search with window hashes to find the longest match length among unmarked words.
    Non-overlapping matches of that length become tiles, earliest first, and their words are marked by removing them.
    Iteration stops when no match has at least ``min_match`` words. ``doc`` may be an excerpt; tiles never span a gap
    in ``doc_positions``.
    """
    item_positions, tiles = np.arange(len(item)), []
    upper_bound = len(item) + 1
    while True:
        length = min_match - 1
        upper_bound = min(upper_bound, len(item) + 1, len(doc) + 1)
        while upper_bound - length > 1:
            mid = (length + upper_bound) // 2
            item_hashes = set(
                _hash_contiguous_windows(item, item_positions, mid)[1].tolist()
            )
            if item_hashes.isdisjoint(
                _hash_contiguous_windows(doc, doc_positions, mid)[1].tolist()
            ):
                upper_bound = mid
            else:
                length = mid
        if length < min_match:
            return tiles

        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            *_hash_contiguous_windows(doc, doc_positions, length)
        ):
            doc_starts_by_hash[window_hash].append(start)
        item_unmarked = np.ones(len(item), bool)
        doc_unmarked = np.ones(len(doc), bool)
        for start, window_hash in zip(
            *_hash_contiguous_windows(item, item_positions, length)
        ):
            while item_unmarked[start] and doc_starts_by_hash[window_hash]:
                doc_start = doc_starts_by_hash[window_hash].popleft()
                item_span = slice(start, start + length)
                doc_span = slice(doc_start, doc_start + length)
                if (
                    doc_unmarked[doc_start]
                    and doc_unmarked[doc_span.stop - 1]
                    and np.array_equal(item[item_span], doc[doc_span])
                ):
                    item_unmarked[item_span] = doc_unmarked[doc_span] = False
                    tiles.append(
                        (
                            int(item_positions[start]),
                            int(doc_positions[doc_start]),
                            length,
                        )
                    )
        item = item[item_unmarked]
        item_positions = item_positions[item_unmarked]
        doc = doc[doc_unmarked]
        doc_positions = doc_positions[doc_unmarked]
        upper_bound = length


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate benchmark items and compute their word hashes and seeds (hashed n-grams of ``width`` words)."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _tokenize_and_hash(batch["text"])
            item_words, widths = np.split(words, offsets[1:-1]), np.minimum(
                np.diff(offsets), min_match
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "item_key": batch["item_key"],
                    "item_id": batch["item_id"],
                    "item_words": [item.view(np.int64) for item in item_words],
                    "width": widths,
                    "seeds": [
                        rolling_hashes(item, width).view(np.int64)
                        for item, width in zip(item_words, widths)
                    ],
                }
            )

    distinct_items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text"
    ).distinct()
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_key long, item_id {id_type}, item_words array<long>, width int, seeds array<long>"
    return checkpoint(distinct_items.mapInArrow(tokenize_items, schema))


def _build_seed_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    n_slots = min(2 << n_seeds.bit_length(), MAX_FILTER_SLOTS)

    def compute_slot_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, bits = _bloom_filter_bits(
                batch["seeds"].flatten().to_numpy().view(np.uint64), n_slots
            )
            yield pa.record_batch({"slot": slots, "bits": bits})

    used_slots = items.select("seeds").mapInArrow(
        compute_slot_bits, "slot long, bits long"
    )
    used_slots = (
        used_slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[used_slots["slot"].to_numpy()] = used_slots["bits"].to_numpy()
    return bloom_filter


def _extract_candidate_excerpts(
    docs: DataFrame,
    seed_filter: np.ndarray,
    widths: list[int],
    min_substring_words: int,
) -> DataFrame:
    """Reduce each text to the ``seeds`` that pass the Bloom filter and the ``words`` and ``positions`` they cover.

    ``places`` holds relative positions, with every gap collapsed to one word. The excerpt's ``digest`` hashes
    ``words`` and ``places``, so it does not depend on the excerpt's offset in the document.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(
        words: np.ndarray, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        seeds = rolling_hashes(words, width)
        slots, bits = _bloom_filter_bits(seeds, len(broadcast_filter.value))
        hits = np.flatnonzero(broadcast_filter.value[slots] & bits == bits)
        doc_rows = np.searchsorted(offsets, hits, side="right") - 1
        is_valid = (hits + width <= offsets[doc_rows + 1]) & (
            (np.diff(offsets)[doc_rows] == width) | (width >= min_substring_words)
        )
        return (
            doc_rows[is_valid],
            seeds[hits[is_valid]],
            (hits[is_valid, None] + np.arange(width)).ravel(),
        )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _tokenize_and_hash(batch["text"])
            doc_rows, seeds, covered = map(
                np.concatenate,
                zip(*(probe_filter(words, offsets, width) for width in widths)),
            )
            doc_order, covered = np.argsort(doc_rows), np.unique(covered)
            doc_rows, seed_offsets = np.unique(doc_rows[doc_order], return_index=True)
            if len(doc_rows):
                covered = np.split(
                    covered, np.searchsorted(covered, offsets[doc_rows[1:]])
                )
                rel_positions = [
                    np.minimum(np.diff(idx, prepend=idx[0]), 2).cumsum(dtype=np.int32)
                    for idx in covered
                ]
                excerpt_words = [words[idx].view(np.int64) for idx in covered]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_rows),
                        "positions": [
                            (idx - offsets[row]).astype(np.int32)
                            for idx, row in zip(covered, doc_rows)
                        ],
                        "digest": [
                            xxhash.xxh3_128_digest(np.concatenate(pair))
                            for pair in zip(excerpt_words, rel_positions)
                        ],
                        "seeds": [
                            np.unique(group).view(np.int64)
                            for group in np.split(seeds[doc_order], seed_offsets[1:])
                        ],
                        "words": excerpt_words,
                        "places": rel_positions,
                    }
                )

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    location_schema = "doc_id long, positions array<int>, digest binary"
    return checkpoint(
        texts.mapInArrow(
            extract_excerpts,
            f"{location_schema}, seeds array<long>, words array<long>, places array<int>",
        )
    )


def _mark_boilerplate_positions(
    items: DataFrame, boilerplate_seeds: DataFrame
) -> DataFrame:
    """Set ``ignored`` to each item's boilerplate word positions, unless the entire item is boilerplate."""
    seeds = items.select(
        "item_key", "width", F.posexplode("seeds").alias("start", "seed")
    )
    positions = F.collect_list(F.sequence("start", F.col("start") + F.col("width") - 1))
    item_boilerplate = (
        seeds.join(boilerplate_seeds, "seed")
        .groupBy("item_key")
        .agg(F.flatten(positions).alias("stock"))
    )
    unique_positions = F.array_distinct("stock")
    ignored = F.when(
        F.array_size(unique_positions) < F.size("item_words"), unique_positions
    ).otherwise(F.col("ignored"))
    return checkpoint(
        items.join(item_boilerplate, "item_key", "left")
        .withColumn("ignored", ignored)
        .drop("stock")
    )


def _candidates(
    excerpts: DataFrame,
    items: DataFrame,
    boilerplate_seeds: DataFrame,
    min_coverage: float,
) -> DataFrame:
    """Return the excerpt ``digest`` and ``item_key`` pairs whose shared seeds could reach ``min_coverage``.

    ``reach`` is an upper bound on the number of item words a seed can cover. An item's most frequent boilerplate
    seeds are excluded from the join as long as they cannot reach ``min_coverage`` on their own (prefix filtering).
    Every candidate is assumed to match them instead, and their total ``reach`` is added as ``credit``.
    """
    size_cols = (F.size("item_words") - F.size("ignored")).alias("n_words"), F.size(
        "ignored"
    ).alias("n_ignored")
    is_boilerplate = F.col("count").isNotNull()
    item_seeds = (
        items.select("item_key", "width", *size_cols, F.explode("seeds").alias("seed"))
        .join(boilerplate_seeds, "seed", "left")
        .groupBy("item_key", "n_words", "seed", "count")
        .agg(
            F.sum(
                F.when(is_boilerplate & (F.col("n_ignored") > 0), 0).otherwise(
                    F.col("width")
                )
            ).alias("reach")
        )
    )
    item_window = Window.partitionBy("item_key")
    cumulative_reach = F.sum("reach").over(
        item_window.orderBy(F.desc_nulls_last("count"), "seed")
    )
    join_seeds = (
        item_seeds.withColumn(
            "skipped",
            is_boilerplate & (cumulative_reach / F.col("n_words") < min_coverage),
        )
        .withColumn(
            "credit",
            F.sum(F.when(F.col("skipped"), F.col("reach")).otherwise(0)).over(
                item_window
            ),
        )
        .filter(~F.col("skipped"))
    )
    # Both sides of the seed and item joins are reshuffled, so adaptive query execution can split skewed partitions.
    return (
        excerpts.select("digest", F.explode("seeds").alias("seed"))
        .join(join_seeds, "seed")
        .groupBy("digest", "item_key")
        .agg(
            ((F.sum("reach") + F.max("credit")) / F.max("n_words")).alias(
                "best_coverage"
            )
        )
        .filter(F.col("best_coverage") >= min_coverage)
    )


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute tiles and coverage for each candidate pair. Here ``doc_start`` is a word index into the excerpt."""
    for batch in batches:
        tilings, coverages = [], []
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("item_words", "words", "places", "ignored")
        ]
        for item, words, rel_positions, ignored, width in zip(
            *columns, batch["width"].to_pylist()
        ):
            tiles = greedy_tiles(
                item.view(np.uint64), words.view(np.uint64), rel_positions, width
            )
            tilings.append(
                [
                    (start, rel_positions.searchsorted(position), length)
                    for start, position, length in tiles
                ]
            )
            covered = {
                start + offset for start, _, length in tiles for offset in range(length)
            }
            coverages.append(
                len(covered.difference(ignored)) / (len(item) - len(ignored))
            )
        results = {
            "coverage": pa.array(coverages, pa.float64()),
            "tiles": pa.array(tilings, pa.list_(TILE_TYPE)),
        }
        yield pa.record_batch(
            {"tiled": batch["digest"], "item_id": batch["item_id"]} | results
        )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    ignore_stock_phrases: bool = False,
) -> DataFrame:
    """Find documents where tiles of at least ``min_match`` words cover at least ``min_coverage`` of a benchmark item.

    Takes ``(doc_id, text)`` and ``(item_id, text)``. Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, with
    zero-based word positions. Text is tokenized on ASCII whitespace and compared ignoring case and punctuation; in
    scripts without spaces, each character is a word. With ``ignore_stock_phrases``, coverage excludes boilerplate
    (phrases shared by more than eight items, such as a common instruction) unless the entire item is boilerplate.

    Every tile consists of seeds: n-grams of ``min_match`` words present on both sides. A single scan therefore reduces
    texts of any length to the excerpts that pass a Bloom filter of the benchmark's seeds. The excerpts are
    deduplicated and joined to the benchmark on seed, and only pairs that could reach ``min_coverage`` are tiled.

    Items shorter than ``min_match`` words must match in full, and those of one or two words must match the entire
    document. Texts that are null or have no words never match; the number of such items is logged. Null ids are
    preserved. Duplicate items count once, while duplicate documents are reported once per occurrence. Ties on match
    length go to the earliest match. Other columns are ignored. If either input is empty, the result is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_match).withColumn(
        "ignored", F.array().cast("array<int>")
    )
    summary = items.agg(
        F.sum(F.size("seeds")),
        F.collect_set(F.nullifzero("width")),
        F.count_if(F.col("width") == 0),
    )
    n_seeds, widths, n_empty_items = summary.first()
    if n_empty_items:
        log.warning(
            "%d benchmark items have no words, and cannot be matched", n_empty_items
        )
    seed_filter = _build_seed_bloom_filter(items, n_seeds or 0)
    excerpts = _extract_candidate_excerpts(
        docs, seed_filter, widths or [min_match], min(MIN_WORDS_INSIDE, min_match)
    )
    distinct_excerpts = checkpoint(excerpts.drop("doc_id", "positions").distinct())

    items_per_seed = (
        items.select(F.explode(F.array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    boilerplate_seeds = checkpoint(
        items_per_seed.filter(F.col("count") > BOILERPLATE_ITEM_THRESHOLD)
    )
    if ignore_stock_phrases and not boilerplate_seeds.isEmpty():
        items = _mark_boilerplate_positions(items, boilerplate_seeds)
    pairs = (
        _candidates(distinct_excerpts, items, boilerplate_seeds, min_coverage)
        .join(distinct_excerpts, "digest")
        .join(items, "item_key")
    )
    tiled = pairs.select(
        "digest", "item_id", "item_words", "width", "ignored", "words", "places"
    ).mapInArrow(
        _tile,
        f"tiled binary, item_id {items.schema['item_id'].dataType.simpleString()}, coverage double, "
        "tiles array<struct<item_start int, doc_start int, length int>>",
    )

    locations = excerpts.select("doc_id", "positions", "digest")
    matches = tiled.filter(F.col("coverage") >= min_coverage)
    overlap = salted_join(
        locations, matches, ["digest"], ["tiled"], unique=(False, True)
    )
    tiles = F.transform(
        "tiles",
        lambda tile: tile.withField("doc_start", F.get("positions", tile["doc_start"])),
    )
    return overlap.select("doc_id", "item_id", "coverage", tiles.alias("tiles"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the highest-coverage benchmark item for each document.

    Ties on coverage go to the largest ``item_id``. Rows with the same ``doc_id``, including null, get the same result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    overlap = find_benchmark_overlap(
        docs, benchmark, ignore_stock_phrases=True
    ).withColumnRenamed("doc_id", "leak_id")
    top_matches = overlap.groupBy("leak_id").agg(
        F.max(F.struct("coverage", "item_id")).alias("worst")
    )
    joined = docs.select("doc_id").join(
        top_matches, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("worst").isNotNull().alias("contaminated"),
        "worst.item_id",
        "worst.coverage",
    )
