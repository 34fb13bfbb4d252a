"""Near-duplicate detection: fast similarity sketches, LSH banding, exact verification and connected components.

Every join here reads both sides from a fresh shuffle, so adaptive query execution can split the skewed partition of
a hot bucket, shingle or component. The checkpoints force those shuffles. The two loops truncate lineage by writing
small tables instead, because a checkpoint inherits its plan's size estimate, which every join multiplies.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.draws import uniform
from tablewright.functions.numeric import pairwise_sum
from tablewright.llm.words import (
    hash_words,
    splitmix64,
    slice_text_batches,
    rolling_hashes,
)
from tablewright.operators.joins import semi_join_by_key
from tablewright.runtime import repartition_if_small
from tablewright.sources.workspace import checkpoint, new_folder_path

log = logging.getLogger(__name__)

EMPTY_BIN = np.iinfo(np.uint64).max
LEADER_GROWTH_FACTOR = 32
PARITY_WORDS = 16
MEMBERS_PER_SALT = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is a single shingle."""
    word_hashes, offsets = hash_words(texts, pc.ascii_lower)
    window_hashes = rolling_hashes(word_hashes, width)
    for start, end in pairwise(offsets):
        if end - start < width:
            yield rolling_hashes(word_hashes[start:end], end - start)
        else:
            shingles = np.sort(window_hashes[start : end - width + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

    In each of the first ``size`` rounds, every shingle is hashed to a random bin, and a bin keeps the minimum hash
    from the earliest round that hit it. Round ``size + i`` assigns all shingles to bin i, so no bin stays empty.
    Two sets match in a bin with probability equal to their Jaccard similarity, and the fraction of matching bins obeys
    the same Chernoff bounds as independent MinHashes. Iteration stops once all bins are filled, which takes a single
    round for a large set.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    lengths = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    unfilled = np.flatnonzero(lengths)
    for round_idx, seed in enumerate(
        splitmix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if len(unfilled) == 0:
            break
        hashes = splitmix64(shingles ^ seed)
        bins = (
            (hashes.view(np.int64) & 0xFFFF) * size >> 16
            if round_idx < size
            else round_idx - size
        )
        flat_indices = np.repeat(unfilled * size, lengths[unfilled]) + bins
        np.minimum.at(sketches.ravel(), flat_indices, round_idx << 48 | hashes >> 16)
        has_empty_bin = sketches[unfilled].max(axis=1) == EMPTY_BIN
        unfilled, shingles = (
            unfilled[has_empty_bin],
            shingles[np.repeat(has_empty_bin, lengths[unfilled])],
        )
    return sketches


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Hash the shingles into bins and return a bitmap of the bins with an odd count (Sandes et al., 2020).

    Each bit that differs between two sets implies an unshared shingle, which gives an upper bound on their overlap.
    """
    counts = np.bincount(
        (splitmix64(shingles) % (64 * PARITY_WORDS)).view(np.int64),
        minlength=64 * PARITY_WORDS,
    )
    return np.packbits(counts % 2 == 1).view(np.int64)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, 100 batches at a time, linking each node to its component's minimum."""
    for chunk in batched(batches, 100):
        edges = pa.Table.from_batches(chunk)
        nodes, (left, right) = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``(left, right)`` to its ``root``, the smallest node in its component.

    Each task contracts its own edges. Where tasks disagree, a node takes its smallest root as its parent, moves its
    other edges to that parent and jumps to its grandparent. This pointer jumping halves every path until each
    component is a star.
    """
    spark = edges.sparkSession
    folder = new_folder_path(spark, "components")
    for step in count():
        directed = edges.select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("root"),
        )
        directed.hint("rebalance", "root").mapInArrow(
            _contract_edges, directed.schema
        ).write.parquet(f"{folder}/{step}")
        contracted = spark.read.schema(directed.schema).parquet(f"{folder}/{step}")

        # A node has converged if it appears only as a root, or always has the same root.
        endpoints = contracted.select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        )
        parents = checkpoint(
            endpoints.groupBy("node").agg(
                F.min("root").alias("parent"), F.max("root").alias("rival")
            )
        )
        if parents.filter(F.col("parent") != F.col("rival")).isEmpty():
            return parents.filter(F.col("node") != F.col("parent")).select(
                "node", F.col("parent").alias("root")
            )
        parents = parents.drop("rival")
        edges = contracted.join(parents, "node").join(
            parents.toDF("root", "right"), "root"
        )
        edges = edges.withColumn(
            "left",
            F.when(edges.root == edges.parent, edges.node).otherwise(edges.parent),
        )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether the Jaccard similarity is at least ``min_percent``, evaluating ``overlap`` only once."""
    return (100 + min_percent) * overlap >= min_percent * (
        size.cast("long") + other_size
    )


def _band_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain multiple sets, each starting in its own component.

    A bucket's leader is the member with the largest total bucket size. Among variants of one text, that is the
    variant with the fewest edits, which matches the most others.
    """
    assignments = sets.select("set_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = checkpoint(
        assignments.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    leader_score = F.sum("count").over(Window.partitionBy("set_id")) + uniform(
        0, "set_id"
    )
    members = checkpoint(
        assignments.join(shared_buckets, "bucket")
        .withColumn("company", leader_score)
        .drop("count")
    )
    leaders = checkpoint(
        members.groupBy("bucket").agg(F.max_by("set_id", "company").alias("leader"))
    )
    flagged = members.join(leaders, "bucket").withColumn(
        "leads", F.col("set_id") == F.col("leader")
    )
    flagged = checkpoint(flagged.drop("company", "leader"))
    default_columns = {"parity": F.lit(None).cast("array<long>"), "n_salts": F.lit(1)}
    return flagged.withColumns(
        {"component": F.col("set_id"), "shareable": F.col("size")} | default_columns
    )


def _prefix_buckets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Bucket sets by their rarest shingles using prefix filtering, which loses no matching pair (Xiao et al., 2008).

    Two sets can overlap only in their rarest shared shingle and the more frequent ones. A set is excluded from
    buckets where this upper bound, ``shareable``, is too small for any match. Boilerplate and the unedited parts of
    many variants are frequent, so they no longer produce candidates from otherwise different sets.
    Shingles that occur in exactly the same sets, such as those around one edit, share a bucket.
    """
    set_keys = ["set_id", "variant"]
    sets = sets.withColumns(
        {"variant": F.hash("shingles"), "size": F.size("shingles").cast("long")}
    )
    occurrences = sets.select(
        *set_keys, "component", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64(*set_keys)).alias("bucket"),
        F.min("size").alias("least_size"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    cross_component = checkpoint(shingle_stats.filter(F.col("is_mixed")))
    frequency_window = Window.partitionBy(*set_keys).orderBy(
        F.desc("frequency"), "bucket", "shingle"
    )
    ranked = occurrences.join(cross_component, "shingle").withColumn(
        "shareable", F.dense_rank().over(frequency_window)
    )
    max_overlap = F.col("shareable").cast("long")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("size"), F.greatest("least_size", max_overlap), min_percent
    )
    assignments = ranked.filter(can_match).groupBy(
        *set_keys, "component", "size", "bucket"
    )
    assignments = assignments.agg(F.max(max_overlap).alias("shareable")).join(
        sets.select(*set_keys, "parity"), set_keys
    )
    return checkpoint(assignments.drop("variant"))


def _candidate_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Pair each leader with its bucket's members from other components, pruning by set size and parity bits.

    Large buckets are salted to reduce skew: members are spread across salts and leaders are replicated to each.
    """
    fields = F.struct("set_id", "component", "size", "shareable", "parity")
    salted_members = members.select(
        "bucket",
        F.pmod(F.hash("set_id"), "n_salts").alias("salt"),
        fields.alias("member"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    replicated_leaders = members.filter(F.col("leads")).select(
        "bucket", all_salts.alias("salt"), fields.alias("leader")
    )

    member, leader = F.col("member"), F.col("leader")
    parity_diffs = [
        member["parity"][word].bitwiseXOR(leader["parity"][word])
        for word in range(PARITY_WORDS)
    ]
    hamming = pairwise_sum(list(map(F.bit_count, parity_diffs)))
    max_overlap = F.least(
        member["shareable"],
        leader["shareable"],
        (member["size"] + leader["size"] - hamming) / 2,
    )
    sides = [
        F.struct(side["set_id"].alias("set_id"), side["component"].alias("component"))
        for side in (member, leader)
    ]
    return (
        salted_members.join(replicated_leaders, ["bucket", "salt"])
        .filter(member["component"] != leader["component"])
        .filter(
            _meets_jaccard_threshold(
                max_overlap, member["size"], leader["size"], min_percent
            )
        )
        .select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b"))
        .select("a.set_id", "a.component", "b.set_id", "b.component")
        .toDF("left_id", "left", "right_id", "right")
        .distinct()
    )


def _verified_links(
    pairs: DataFrame, shingled: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the resulting edges between components."""
    shingled = shingled.select("set_id", "shingles")
    with_sets = pairs.join(shingled.toDF("left_id", "left_set"), "left_id")
    with_sets = with_sets.join(shingled.toDF("right_id", "right_set"), "right_id")
    overlap = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    matches = with_sets.filter(
        _meets_jaccard_threshold(
            overlap, F.size("left_set"), F.size("right_set"), min_percent
        )
    )
    return matches.select("left", "right")


def _filter_unresolved_buckets(members: DataFrame, n_leaders: float) -> DataFrame:
    """Keep buckets that span multiple components and sample about ``n_leaders`` leaders in each.

    Members of a bucket's largest component are never sampled, since the other members are compared with them on
    becoming leaders.
    """
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.ceil(F.sum("count") / MEMBERS_PER_SALT).cast("int").alias("n_salts"),
    )
    unresolved = checkpoint(bucket_stats.filter(F.col("outsiders") > 0))
    is_leader = (F.col("component") != F.col("largest")) & (
        uniform(0, "set_id") * F.col("outsiders") < n_leaders
    )
    return (
        members.drop("n_salts")
        .join(unresolved, "bucket")
        .withColumn("leads", is_leader)
        .drop("largest", "outsiders")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` for
    every row. Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated.

    Identical sets are deduplicated first. The rest become candidates if any band of their sketches matches; with the
    defaults, the false negative rate is 5 in a million at the threshold and 6 in 100 billion at 85%. Every match is
    verified on the full sets. Each bucket has one leader, which is compared with the members outside its component
    and then removed. Sets whose buckets still span multiple components move to much smaller buckets keyed by their
    rarest shingles. The step then repeats, with more leaders each time, until every bucket is resolved, so no
    candidate that could merge two groups is skipped. Texts without rare shingles, such as filled-in forms, stay in
    large buckets, where every pair is checked on 1,024 parity bits. That check shuffles no data but is quadratic.

    A text that is null or has no words matches nothing. A row with a null id joins the group of an identical set that
    has an id, if any; otherwise it has a null component and is kept. Duplicate rows get identical results and add no
    comparisons. Rows that share only an id are each matched on their own text, and sets with the same minimum id
    form one group. Other columns are ignored, and empty input gives empty output.
    """
    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_seeds = splitmix64(np.arange(1, bands * band_size + 1, dtype=np.uint64))
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], shingle_words))
            sketches = similarity_sketches(sets, bands * band_size)
            buckets = (
                splitmix64(sketches ^ bin_seeds)
                .reshape(len(sets), bands, band_size)
                .sum(axis=2)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": list(buckets),
                }
            )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch(
                {
                    "set_id": batch["doc_id"],
                    "shingles": pa.array(
                        [shingles.view(np.int64) for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                    "parity": list(map(parity_bits, sets)),
                }
            )

    sketched = checkpoint(
        texts.mapInArrow(
            compute_sketches,
            "doc_id long, size long, digest binary, buckets array<long>",
        )
    )
    distinct_sets = checkpoint(
        sketched.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        .groupBy("digest", "size", "buckets")
        .agg(F.min("doc_id").alias("set_id"))
    )
    members = _band_buckets(distinct_sets)
    shingled = checkpoint(
        semi_join_by_key(
            texts, "doc_id", members.select(F.col("set_id").alias("doc_id"))
        )
        .mapInArrow(
            compute_shingles, "set_id long, shingles array<long>, parity array<long>"
        )
        .filter(F.size("shingles") > 0)
    )
    # Duplicate rows would multiply the comparisons, but deduplicating shuffles all sets, so check for them first.
    if (
        not sketched.groupBy("doc_id")
        .count()
        .dropna()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        shingled = checkpoint(shingled.distinct())

    groups = distinct_sets.select("digest", F.col("set_id").alias("component"))
    merged_component = F.coalesce("root", "component")
    folder = new_folder_path(docs.sparkSession, "unsettled_buckets")
    for step in count(1):
        if members.isEmpty():
            break
        log.info(
            "Comparing near copies with the leaders of their buckets, step %d", step
        )
        edges = _verified_links(
            _candidate_pairs(members, min_percent), shingled, min_percent
        )
        merges = connected_components(edges).toDF("component", "root")
        groups = (
            groups.join(merges, "component", "left")
            .withColumn("component", merged_component)
            .drop("root")
        )
        non_leaders = members.filter(~F.col("leads")).join(merges, "component", "left")
        non_leaders = checkpoint(
            non_leaders.withColumn("component", merged_component).drop("root")
        )
        if step == 1:
            unresolved_ids = (
                _filter_unresolved_buckets(non_leaders, 0)
                .select("set_id", "component")
                .distinct()
            )
            unresolved_sets = checkpoint(unresolved_ids.join(shingled, "set_id"))
            shingled = unresolved_sets.drop("component")
            non_leaders = _prefix_buckets(unresolved_sets, min_percent)
        members = _filter_unresolved_buckets(non_leaders, LEADER_GROWTH_FACTOR**step)
        members.write.parquet(f"{folder}/{step}")
        members = docs.sparkSession.read.schema(members.schema).parquet(
            f"{folder}/{step}"
        )

    component_id = F.coalesce("component", "doc_id")
    return sketched.join(groups, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 75% Jaccard similarity on five-word shingles, marking each group's smallest id as kept."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
