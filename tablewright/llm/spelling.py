"""Spelling variant grouping: link each word to a much more frequent one at edit distance 1, and resolve the root.

Two words at edit distance 1 have letter-count vectors at a squared distance of at most 2. These distances are
computed from Gram matrices over blocks of words with adjacent lengths, and candidates are verified letter by letter.

Blocking on length alone would give oversized blocks, so they are split further without losing any pair. If the edit
falls in a given window of positions, both words have the same prefix and suffix around it (the ``frame``). The
blocking key is therefore length, window and frame, and an oversized block's window is halved until the block fits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import prevent_inlining
from tablewright.runtime import core_count, repartition_if_small
from tablewright.sources.workspace import checkpoint, materialize

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
BLOCKING_KEYS = ["length", "start", "end", "frame"]
WORDS_PER_TASK = 25_000
GRAM_ROWS = 128
# Larger alphabets share columns of the count matrix. Collisions never push a true match above a distance of 2.
MAX_LETTER_COLUMNS = 128
# Up to this many letters, squared distances are exact in single precision.
MAX_SINGLE_PRECISION_WIDTH = 2048
PAD_CODE_POINT = -1


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``(doc_id, word)`` row for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    ``letters`` is a regex character class that includes a-z. Texts are not truncated, and null or empty texts produce
    no rows. Duplicate rows are not deduplicated, null ids are preserved, and other columns are ignored.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{letters}{{{max(min_length, 1)},}}"), 0
    )
    words = texts.select("doc_id", F.explode(tokens).alias("word"))
    # lower() would also change non-ASCII uppercase letters, and translate() is too slow to apply to every word.
    lowered = F.when(
        F.col("word").rlike("[A-Z]"),
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase),
    )
    return words.withColumn("word", prevent_inlining(F.coalesce(lowered, "word")))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Count rows per ``word`` as ``n``, for words with at least ``min_length`` code points and ``min_count`` rows."""
    eligible = occurrences.filter(F.length("word") >= min_length)
    return (
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def find_pairs_by_letter_counts(
    code_points: np.ndarray, block_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs ``i < j`` in the same block whose letter-count vectors have a squared distance of at most 2.

    ``code_points`` has one row per word, and ``block_ends[i]`` is the exclusive end of row i's block. Only the
    slices of the Gram matrix that cover its diagonal blocks are computed.
    """
    rows, positions = np.nonzero(code_points != PAD_CODE_POINT)
    alphabet, columns = np.unique(code_points[rows, positions], return_inverse=True)
    n_columns = min(len(alphabet), MAX_LETTER_COLUMNS)
    counts = np.bincount(
        rows * n_columns + columns % n_columns, minlength=len(code_points) * n_columns
    )
    dtype = (
        np.float32 if code_points.shape[1] <= MAX_SINGLE_PRECISION_WIDTH else np.float64
    )
    counts = counts.reshape(len(code_points), n_columns).astype(dtype)
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    for start in range(0, len(code_points), GRAM_ROWS):
        chunk = np.arange(start, min(start + GRAM_ROWS, len(code_points)))
        end = block_ends[chunk[-1]]
        candidates = np.arange(start, end)
        distances = (
            squared_norms[chunk, None]
            + squared_norms[start:end]
            - 2 * counts[chunk] @ counts[start:end].T
        )
        left, right = np.nonzero(
            (distances <= 2)
            & (candidates > chunk[:, None])
            & (candidates < block_ends[chunk, None])
        )
        yield start + left, start + right


def _one_edit_apart(
    shorter: np.ndarray, other: np.ndarray, at_word_end: np.ndarray
) -> np.ndarray:
    """Check whether windows differ by one substitution, or one insertion in ``other``. Windows are padded by one.

    To avoid double counting, a pair matches only in the window where its words first differ. Two long windows never
    match either, because their words are compared as the short entries of the next length.
    """
    width = shorter.shape[1] - 1
    mismatches = shorter != other
    first_mismatch = mismatches.argmax(axis=1)
    matches_after_shift = (shorter[:, :-1] == other[:, 1:]) | (
        np.arange(width) < first_mismatch[:, None]
    )
    is_insertion = matches_after_shift.all(axis=1) & (
        (first_mismatch < width) | at_word_end
    )
    return (shorter[:, -1] == PAD_CODE_POINT) & np.where(
        other[:, -1] == PAD_CODE_POINT, mismatches.sum(axis=1) == 1, is_insertion
    )


def _compare_blocks(entries: pa.Table) -> pa.Table:
    """Count each entry's neighbours at edit distance 1 within its block, and find the most frequent one.

    ``entries`` must contain complete blocks.
    """
    entries = entries.append_column(
        "width", pc.subtract(entries["end"], entries["start"])
    )
    entries = entries.sort_by(
        [(name, "ascending") for name in ("width", "start", "frame", "is_long")]
    )
    widths, starts, is_long = (
        entries[name].to_numpy() for name in ("width", "start", "is_long")
    )
    frame_ids = entries["frame"].combine_chunks().dictionary_encode().indices.to_numpy()
    block_ids = np.cumulative_sum(
        np.diff([widths, starts, frame_ids]).any(axis=0), include_initial=True
    )
    block_ends = np.searchsorted(block_ids, block_ids, side="right")
    at_word_end = pc.equal(entries["end"], entries["length"]).to_numpy()

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries) - 1)
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(widths, prepend=0)), len(entries)]
    ):
        windows = np.array(
            entries["window"][first:end].to_numpy(), f"U{widths[first] + 1}"
        )
        code_points = windows.view(np.int32).reshape(end - first, -1)
        code_points[~is_long[first:end], -1] = PAD_CODE_POINT
        for left, right in find_pairs_by_letter_counts(
            code_points, block_ends[first:end] - first
        ):
            is_match = _one_edit_apart(
                code_points[left], code_points[right], at_word_end[first + left]
            )
            pairs = first + np.stack([left[is_match], right[is_match]])
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(best_rank, pairs.ravel(), ranks[pairs[::-1].ravel()])

    best = entries.select(["word", "n"]).take(
        pa.array(frequency_order[best_rank], mask=n_near == 0)
    )
    return pa.table(
        [entries["word"], entries["n"], n_near, *best.columns],
        ["word", "n", "n_near", "form", "form_n"],
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Halve each entry's window (``start`` to ``end`` of ``length`` letters) and emit a row per non-empty half."""

    def make_window(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    start, end = F.col("start"), F.col("end")
    mid = F.shiftright(start + end, 1)
    halves = entries.select(
        "word",
        "n",
        "length",
        F.inline(F.array(make_window(start, mid), make_window(mid, end))),
    )
    frame = F.concat(F.left("word", start), F.right("word", F.col("length") - end))
    return halves.filter(start < end).withColumn("frame", frame)


def _assign_blocks(words: DataFrame, max_block_words: int) -> DataFrame:
    """Assign each word to blocks of at most ``max_block_words``, under both its length and its length minus one.

    A one-letter window cannot be split further, so its block is bounded by the alphabet size instead.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    full_windows = words.withColumn("length", lengths).withColumns(
        {"start": F.lit(0), "end": F.col("length")}
    )
    entries = _split_windows(full_windows)
    finished = []
    while True:
        sizes = (
            entries.filter(F.col("end") - F.col("start") > 1)
            .groupBy(BLOCKING_KEYS)
            .count()
        )
        oversized = materialize(
            sizes.filter(F.col("count") > max_block_words).select(BLOCKING_KEYS),
            "crowded_blocks",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, entries)
        finished.append(entries.join(oversized, BLOCKING_KEYS, "left_anti"))
        entries = _split_windows(
            checkpoint(entries.join(oversized, BLOCKING_KEYS, "left_semi"))
        )


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate roots down level by level. Joining on ``form`` avoids skew: unlike a root, it maps to few words.

    Counts drop by at least a fixed factor per level, so the number of levels is logarithmic in the largest count.
    """
    words = materialize(
        words.withColumn("root", F.when(F.isnull("form"), F.col("word"))),
        "spelling_forms",
    )
    levels = [words.filter(F.isnotnull("root"))]
    while not (unresolved := words.filter(F.isnull("root")).drop("root")).isEmpty():
        parents = levels[-1].select(F.col("word").alias("form"), "root")
        words = materialize(unresolved.join(parents, "form", "left"), "spelling_forms")
        levels.append(words.filter(F.isnotnull("root")))
    return reduce(DataFrame.unionByName, levels)


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 2, max_block_words: int = 4096
) -> DataFrame:
    """Find the preferred spelling (``form``) and ``root`` of each ``(word, n)`` row in a vocabulary.

    Words are neighbours if they differ by one code point insertion, deletion or substitution; ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour, with ties broken by code point order, provided its
    count ``form_n`` is at least ``min_ratio`` times ``n``. Otherwise both are null. ``root`` is the last word in the
    chain of forms, or the word itself. ``max_block_words`` affects only performance.

    Rows with a null or empty word, or a count that is null or below 1, are dropped. Counts of duplicate words are
    summed, and words may be any length. Other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    valid_words = vocabulary.filter((F.length("word") > 0) & (F.col("n") >= 1))
    words = checkpoint(
        valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )

    n_words = words.count()
    n_tasks = max(
        math.ceil(n_words / WORDS_PER_TASK),
        min(core_count(words.sparkSession), n_words // GRAM_ROWS),
        1,
    )
    is_long = F.length("word") > F.col("length")
    entries = _assign_blocks(words, max_block_words).withColumns(
        {
            "is_long": is_long,
            "window": F.substr(
                "word",
                F.col("start") + 1,
                F.col("end") - F.col("start") + is_long.cast("int"),
            ),
            "task": F.pmod(F.hash(*BLOCKING_KEYS), n_tasks),
        }
    )
    by_task = entries.repartitionById(n_tasks, "task").groupBy("task")
    block_results = by_task.applyInArrow(
        _compare_blocks, "word string, n long, n_near long, form string, form_n long"
    )

    candidate = F.when(
        F.col("n_near") > 0,
        F.struct((-F.col("form_n")).alias("rarity"), "form", "form_n"),
    )
    totals = block_results.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min(candidate).alias("best")
    )
    with_forms = totals.withColumn(
        "best", F.when(F.col("best.form_n") >= min_ratio * F.col("n"), F.col("best"))
    )
    with_roots = _propagate_roots(
        with_forms.select("word", "n", "n_near", "best.form", "best.form_n")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map corpus words with at least five letters and three occurrences to their more frequent spellings."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_variants(
        count_words(extract_words(docs, min_length=5), min_length=5, min_count=3)
    )
