"""Pipeline that converts raw documents into token files for training.

Filters out documents with an unidentified language, near-duplicates and documents contaminated with benchmark items.
The remaining documents are mixed according to the target source weights and written as token IDs in mix order. Each
stage writes its output to Parquet, and the next stage reads it back.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import find_benchmark_overlap
from tablewright.llm.language import fit_dictionaries, identify_language
from tablewright.llm.mixing import (
    MIX_POSITION_COL,
    mix_sources,
    build_mixed_documents,
    assign_round_robin_weights,
)
from tablewright.llm.near_dedup import find_near_duplicates
from tablewright.llm.tokens import TokenizerFile, read_token_files, write_token_files
from tablewright.sources.workspace import checkpoint, new_folder_path

log = logging.getLogger("tablewright.llm.pipeline")

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
END_OF_DOCUMENT = 2
# Broadcast the IDs to drop up to this count, to avoid shuffling document text. Above it, use a shuffle hash join,
# which shuffles the text by ID but avoids a sort.
MAX_BROADCAST_IDS = 4_000_000


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents with no confident language match.

    Null texts and texts without letters are dropped. If no document has a language label, all rows are dropped.
    Duplicate rows and nulls in other columns are kept, and long texts are not truncated. As in all stages, extra
    columns are dropped and empty input produces empty output.
    """
    identified = identify_language(
        docs.select(DOCUMENT_COLUMNS), fit_dictionaries(docs)
    )
    return identified.filter(~F.col("rejected")).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster.

    Texts without words and rows with a null ID are never clustered, so they are kept. Rows that share an ID are kept
    or dropped together. Long texts are not truncated.
    """
    duplicate_ids = checkpoint(
        find_near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    )
    join_strategy = (
        "broadcast" if duplicate_ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return docs.select(DOCUMENT_COLUMNS).join(
        duplicate_ids.hint(join_strategy), "doc_id", "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order and ignoring stock phrases.

    Texts without words are kept, and long texts are not truncated. Rows that share an ID, including a null ID, are
    kept or dropped together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    overlap = find_benchmark_overlap(docs, benchmark, ignore_stock_phrases=True)
    contaminated_ids = checkpoint(overlap.select(F.col("doc_id").alias("leak_id")))
    join_strategy = (
        "broadcast" if contaminated_ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leak_id"))
    return docs.select(DOCUMENT_COLUMNS).join(
        contaminated_ids.hint(join_strategy), join_condition, "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources to 150% of the input word count, with round-robin weights of 5, 2 and 1 and at most two epochs each.

    Each contiguous passage that a block takes from a document becomes a row with that document's ID, so a long text
    produces many rows. The added ``mix_position`` column records the row order, which Parquet does not preserve. A
    null source is treated as its own source, duplicate rows count as separate documents, and texts without words are
    dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    mixture = mix_sources(
        docs, assign_round_robin_weights(docs), size_ratio=1.5, max_epochs=2
    )
    return build_mixed_documents(docs, mixture).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return each document's offset, token count and checksum.

    Each row is stored without truncation and ends with the end-of-document token; a null text produces only that
    token. Rows are ordered by ``mix_position`` or, for unmixed documents, by ID with nulls first.
    """
    output_dir = new_folder_path(spark, "token_files")
    order_by = (
        MIX_POSITION_COL if (MIX_POSITION_COL, "bigint") in docs.dtypes else "doc_id"
    )
    write_token_files(docs, output_dir, TokenizerFile.read(), END_OF_DOCUMENT, order_by)
    log.info("Token files are in %s", output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_files", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to the shared directory."""
    output_dir = new_folder_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        log.info("Stage %s is in %s/%s", name, output_dir, name)
    return docs


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    run(
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate(),
        sys.argv[1],
    )
