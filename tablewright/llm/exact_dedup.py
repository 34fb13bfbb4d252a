"""Exact deduplication of whole documents and line sequences, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.runtime import (
    get_broadcast_threshold,
    repartition_if_small,
    target_task_count,
)
from tablewright.sources.workspace import checkpoint

# A segment runs to the end of a sentence or line, up to 512 characters. An empty text yields one empty segment.
SEGMENT_PATTERN = r"[^\n.!?]{1,512}+[\n.!?]?|[\n.!?]|\A\z"
LINE_TRIM_CHARS = " \t\r"


def find_exact_copies(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    pieces_per_chunk: int = 16,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group exact duplicates using content-defined chunking, and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for every row. A chunk
    ends after each sentence or line whose hash is divisible by ``pieces_per_chunk``. A chunk id combines the chunk's
    ``fingerprint`` with its rank among distinct chunks sharing that fingerprint, so hash collisions are resolved by
    comparing content. Texts are therefore equal if and only if their chunk id lists (the ``recipe`` column) are equal.
    Text is shuffled only once, as chunks deduplicated map-side; later stages shuffle chunk ids.

    Null text is treated as empty. Texts of any length are compared in full, after applying ``normalise`` if provided.
    Null ids sort first. Duplicate rows are all counted and returned, but at most one is marked as kept. Other columns
    are ignored. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    content = F.coalesce(
        normalise(F.col("text")) if normalise else F.col("text"), F.lit("")
    )
    segmented = repartition_if_small(
        docs.select("doc_id", content.alias("text"))
    ).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(SEGMENT_PATTERN), 0).alias("pieces"),
    )

    def is_chunk_boundary(offset: Column) -> Column:
        is_anchor = F.xxhash64(F.get("pieces", offset - 1)) % pieces_per_chunk == 0
        return (offset == 0) | (offset == F.size("pieces")) | is_anchor

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.get("cuts", index)
        return F.array_join(F.slice("pieces", start + 1, end - start), "")

    text_chunks = F.transform(F.slice("cuts", 2, F.size("cuts")), build_chunk)
    chunks = (
        segmented.withColumn(
            "cuts", F.filter(F.sequence(F.lit(0), F.size("pieces")), is_chunk_boundary)
        )
        .select(
            "doc_id",
            "text_sha256",
            F.posexplode(text_chunks).alias("position", "chunk"),
        )
        .withColumn("fingerprint", fingerprint(F.col("chunk")))
    )

    variants = chunks.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("chunk")).alias("variants")
    )
    collisions = checkpoint(
        variants.filter(F.size("variants") > 1).select(
            "fingerprint", F.posexplode("variants").alias("rank", "chunk")
        )
    )
    collision_bytes = (
        collisions.agg(F.sum(F.octet_length("chunk") + 32)).first()[0] or 0
    )
    if collision_bytes <= max(get_broadcast_threshold(spark), 0):
        collisions = F.broadcast(collisions)

    chunk_id = F.struct(
        "position", "fingerprint", F.coalesce("rank", F.lit(0)).alias("rank")
    )
    chunk_lists = checkpoint(
        chunks.join(collisions, ["fingerprint", "chunk"], "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.sort_array(F.collect_set(chunk_id)).alias("recipe"),
            F.count_if(F.col("position") == 0).alias("rows"),
        )
        .withColumn(
            "salt", F.pmod(F.xxhash64("doc_id"), F.lit(target_task_count(spark)))
        )
    )

    # Salting avoids skew from large duplicate groups: only one partial aggregate per salt reaches the window.
    group_window = Window.partitionBy("recipe")
    partial_aggs = chunk_lists.groupBy("recipe", "salt").agg(
        F.max("doc_id").alias("largest"), F.sum("rows").alias("size")
    )
    groups = partial_aggs.select(
        "recipe",
        "salt",
        F.max("largest").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    rows = chunk_lists.join(groups, ["recipe", "salt"]).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias(
            "kept"
        ),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate sequences of ``window_lines`` lines, keeping the first occurrence by ``doc_id`` and position.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed``, the merged ``(first, last)``
    ranges of zero-based line numbers. Windows overlap, and a line is removed if any duplicate window covers it,
    including duplicates within the same document. Lines are compared after trimming spaces, tabs and carriage returns.
    Blank lines do not count towards the window size and are removed only when inside a duplicate window.

    Null text stays null and has zero lines. Texts shorter than one window are unchanged, and there is no maximum
    length. Null ids sort first. Rows with the same id are ordered by text hash, and duplicate rows are treated as one
    document and get identical results. Other columns are ignored. Empty input returns an empty result.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    texts = texts.withColumn(
        "document", F.struct("doc_id", F.xxhash64("text").alias("tie"))
    )

    def build_numbered_line(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"), F.btrim(line, F.lit(LINE_TRIM_CHARS)).alias("text")
        )

    def build_line_window(last_line: Column, index: Column) -> Column:
        content = F.array_join(F.slice("lines", index + 1, window_lines)["text"], "\n")
        return F.struct(
            F.unhex(F.md5(content)).alias("digest"),
            F.get("lines", index)["number"].alias("first"),
            last_line["number"].alias("last"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), build_numbered_line),
        lambda line: line["text"] != "",
    )
    windows = texts.select("document", non_blank_lines.alias("lines")).select(
        "document",
        F.inline(
            F.transform(
                F.slice("lines", window_lines, F.size("lines")), build_line_window
            )
        ),
    )

    # Find the first occurrence in two stages so that a hot digest never lands in a single task: rank within each
    # salt, then rank the top rows together under a null salt. Known duplicates keep their salt in the second stage.
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest", "salt").orderBy("document", "first")
    )
    salt = F.pmod(
        F.xxhash64("document", "first"), F.lit(target_task_count(docs.sparkSession))
    )
    duplicates = (
        windows.withColumn("salt", salt)
        .withColumn("salt", F.when(occurrence_rank > 1, F.col("salt")))
        .withColumn("place", occurrence_rank)
        .filter(F.col("salt").isNotNull() | (F.col("place") > 1))
    )
    positions = F.flatten(F.collect_set(F.sequence("first", "last")))
    lines_to_remove = duplicates.groupBy("document").agg(
        F.sort_array(F.array_distinct(positions)).alias("covered")
    )

    # Use a shuffle hash join to avoid sorting the texts; the build side holds only line numbers.
    marked = texts.join(
        lines_to_remove.hint("shuffle_hash"), "document", "left"
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("covered", F.array().cast("array<int>")).alias("covered"),
    )
    remaining = F.array_except(
        F.transform("lines", lambda _, number: number), "covered"
    )
    range_starts = F.array_except(
        "covered", F.transform("covered", lambda number: number + 1)
    )
    range_ends = F.array_except(
        "covered", F.transform("covered", lambda number: number - 1)
    )
    return marked.select(
        "doc_id",
        F.array_join(
            F.transform(remaining, lambda number: F.get("lines", number)), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.size("covered").alias("n_removed"),
        F.arrays_zip(range_starts.alias("first"), range_ends.alias("last")).alias(
            "removed"
        ),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return find_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(
        "n_chunks"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing three-line sequences that occurred earlier in the corpus."""
    return remove_repeated_lines(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).drop("removed")


# DuckDB reference queries that the tests use to verify the results of the two jobs.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [bare, lead(bare, 1) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone FROM repeats
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           count(*) AS n_lines, count(gone) AS n_removed
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
