"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.draws import uniform
from tablewright.runtime import collect_tuples, repartition_if_small

UNDETERMINED = "und"
# Compress in chunks, because later matches in a long text come from the text itself rather than the dictionary.
CHUNK_BYTES = 2048
# Very short inputs would be stored uncompressed, giving the same size for every language. Padding forces compression.
PADDING = b" " * 32


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and collapse non-letters to single spaces. Return null if it contains no letters."""
    return F.when(
        text.rlike(r"\p{L}"),
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")),
    )


def fit_dictionaries(
    labeled_docs: DataFrame,
    docs_per_language: int = 500,
    dictionary_bytes: int = 64 << 10,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each language from ``(doc_id, text, lang)`` rows.

    Up to ``docs_per_language`` documents are sampled by id hash. Their distinct lines fill the dictionary in hash
    order, with repeated lines last because boilerplate says little about a language. Every task holds all
    dictionaries in memory, so an error is raised if there are more than ``max_languages`` languages.

    Rows with a null in any of the three columns, or with no letters, are skipped. All lines of a sampled text are
    eligible, regardless of its length. Duplicate rows each count towards the sample size, and their lines count as
    repeated. Other columns are ignored. Empty input returns no dictionaries.
    """
    valid_docs = (
        labeled_docs.select("doc_id", "text", "lang")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    counts = dict(
        collect_tuples(
            valid_docs.groupBy("lang").count(),
            "languages for max_languages",
            max_languages,
        )
    )
    if not counts:
        return {}
    # Downsample to about twice the sample size before ranking, to avoid shuffling an entire language to one task.
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(2 * docs_per_language + 50) / n for n in counts.values()]),
    )
    candidates = valid_docs.withColumn("draw", uniform(0, "doc_id")).filter(
        F.col("draw") < fractions[F.col("lang")]
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    sample = candidates.withColumn("place", sample_rank).filter(
        F.col("place") <= docs_per_language
    )

    lines = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(r"[^\n]{1,400}+"), 0)).alias(
            "line"
        ),
    )
    line_counts = (
        lines.groupBy("lang", _normalize_text(F.col("line")).alias("line"))
        .count()
        .dropna()
    )
    lang_window = Window.partitionBy("lang").orderBy(
        "count", F.xxhash64("line"), "line"
    )
    with_cumulative_bytes = line_counts.withColumn(
        "filled", F.sum(F.octet_length("line") + 1).over(lang_window)
    )
    contents = (
        with_cumulative_bytes.filter(F.col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("filled", "line")))["line"], " "
            )
        )
    )
    return {lang: content.encode() for lang, content in contents.collect()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on each row's full ``text``.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size, with ties broken alphabetically.
    ``score`` is its margin, from 0 to 1: the fraction of bytes saved relative to the second-best language, or 1 if
    there is only one language. Texts with a margin below ``min_margin`` are rejected.

    Texts that are null or contain no letters are labeled ``und``, score 0 and are rejected, as are all texts when
    ``dictionaries`` is empty. Duplicate rows get identical results. Existing columns with the three output names are
    overwritten. Empty input returns an empty result.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]

    @F.arrow_udf("lang string, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Use a short minimum match and a deeper search, since the preset levels miss most word-level matches.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=4,
            hash_log=17,
            chain_log=17,
            window_log=(max(map(len, contents), default=0) + CHUNK_BYTES).bit_length(),
            write_content_size=False,
        )
        compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

        def predict_language(text: bytes | None) -> tuple[str | None, float]:
            if not text or not compressors:
                return None, 0.0
            chunks = [
                b" " + text[start : start + CHUNK_BYTES] + PADDING
                for start in range(0, len(text), CHUNK_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
            smallest, second_smallest = sorted([*sizes, np.inf])[:2]
            return languages[sizes.index(smallest)], 1 - smallest / second_smallest

        for texts in batches:
            predictions = [predict_language(text.as_py()) for text in texts]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
            )

    classified = repartition_if_small(docs).withColumn(
        "lang_pred", classify(_normalize_text(F.col("text")).cast("binary"))
    )
    prediction = F.col("lang_pred")
    return classified.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": prediction["margin"],
            "rejected": prediction["lang"].isNull()
            | (prediction["margin"] < min_margin),
        }
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit dictionaries on a 75% training split of the corpus and predict the language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = fit_dictionaries(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), dictionaries)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
