"""Corpus tokenization: flat binary files of token ids for training, and token counts cached by content digest."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from importlib import metadata
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import column
from tablewright.llm.words import slice_text_batches
from tablewright.runtime import (
    get_broadcast_threshold,
    core_count,
    default_settings,
    create_local_dataframe,
    repartition_if_small,
    target_task_count,
)
from tablewright.sources import files
from tablewright.sources.workspace import checkpoint, new_folder_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 2 << 20
# Cap the Arrow batch size: a batch is copied several times in transit, and workers encode only this much at a time.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODE_BYTES)}
MIN_PART_BYTES = 64 << 10
PARTS_PER_CORE = 4
REMEMBERED_BYTES = 48 << 20
CHUNK_CACHE_SIZE = 256
READ_TOKENS = 2 << 20
MISSING_DOC_ID = -(1 << 63)
MANIFEST_SCHEMA = (
    "part int, stem string, dtype string, n_docs long, n_tokens long, base long"
)
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
BYTES_PER_CACHE_MISS = 96


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, serialized with the tasks."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> TokenizerFile:
        """Read a local tokenizer file. Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
        path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"Expected a .json or .model file, not {path.name}")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A SHA-256 digest of the file contents and the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()


class Encoder:
    """Encodes full texts to the library's token ids, without adding special tokens, truncating or padding.

    Byte-level BPE pre-tokenizes text into words and never merges across them. Text can therefore be split at
    context-independent word boundaries, and each distinct piece encoded only once. Encoded pieces are cached, and
    the cache is cleared when it reaches :data:`REMEMBERED_BYTES`.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self.file = file
        self.known = pa.schema(
            {"piece": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self.file.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.file.content)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.file.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        if self.file.library == "sentencepiece":
            return self.tokenizer.vocab_size() - 1
        return max(self.tokenizer.get_vocab().values())

    @cached_property
    def word_ends(self) -> np.ndarray | None:
        """A lookup table of byte pairs that are safe split points, or None if texts cannot be split."""
        if self.file.library != "tokenizers":
            return None
        tokenizer = self.tokenizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and isinstance(tokenizer.model, tokenizers.models.BPE)
            and pre_tokenizer.use_regex
            and not (
                pre_tokenizer.add_prefix_space
                or tokenizer.normalizer
                or tokenizer.model.dropout
            )
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
        )
        if not is_plain_byte_level:
            return None
        alphanumeric = np.array([bytes([byte]).isalnum() for byte in range(256)])
        is_boundary = np.outer(alphanumeric, ~alphanumeric & (np.arange(256) < 128))
        is_boundary[:, ord(" ")] = True
        for space in filter(str.isspace, map(chr, range(0x3001))):
            is_boundary[space.encode()[-1], ord(" ")] = False
        for token in added_tokens:
            for byte_pair in pairwise(token.content.encode()):
                is_boundary[byte_pair] = False
        return is_boundary

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Return ids and offsets, where text i maps to ``ids[offsets[i]:offsets[i + 1]]``."""
        if self.word_ends is not None:
            return self._encode_distinct_pieces(texts.cast(pa.large_string()))
        if self.file.library == "sentencepiece":
            id_lists = (
                self.tokenizer.encode(text, num_threads=1) for text in texts.to_pylist()
            )
        else:
            id_lists = (
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
        encoded = pa.array(
            [np.array(ids, np.uint32) for ids in id_lists], pa.large_list(pa.uint32())
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_distinct_pieces(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        utf8 = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_split = np.zeros(len(utf8) + 1, bool)
        is_split[1:-1] = self.word_ends[utf8[:-1], utf8[1:]]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(utf8)
        )
        pieces = pieces.dictionary_encode()

        cache = (
            self.known
            if self.known.nbytes < REMEMBERED_BYTES
            else self.known.schema.empty_table()
        )
        distinct_pieces = pieces.dictionary.cast(pa.string())
        match_indices = pc.index_in(cache["piece"], distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        new_entries = self._encode_pieces(distinct_pieces.take(miss_indices))
        self.known = pa.concat_tables([cache, new_entries])
        if self.known["piece"].num_chunks > CHUNK_CACHE_SIZE:
            self.known = self.known.combine_chunks()

        id_lists = pa.concat_tables(
            [cache.filter(match_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        encoded = id_lists.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                pieces.indices.to_numpy()
            ]
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(splits, bounds)
        ].astype(np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Table:
        """Encode pieces in batches, then recover the piece boundaries from the token byte lengths."""
        encodings = (
            self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(pieces.to_numpy(zero_copy_only=False), 128)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        token_starts = np.cumulative_sum(self.token_bytes[ids], include_initial=True)
        piece_starts = np.cumulative_sum(
            pc.binary_length(pieces).to_numpy(), include_initial=True
        )
        id_lists = pa.ListArray.from_arrays(
            np.searchsorted(token_starts, piece_starts).astype(np.int32), ids
        )
        return pa.table({"piece": pieces, "ids": id_lists})


def _encoder_per_worker(
    spark: SparkSession, tokenizer: TokenizerFile
) -> Callable[[], Encoder]:
    """Return a getter for an encoder loaded once per Python worker, since broadcast values persist across tasks."""
    worker_cache = spark.sparkContext.broadcast({})
    return lambda: worker_cache.value.setdefault("encoder", Encoder(tokenizer))


def _estimate_num_parts(texts: DataFrame, part_bytes: int) -> int:
    """Return a partition count averaging ``part_bytes`` of text each, raised for small corpora to use the cores."""
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    min_parts = min(
        PARTS_PER_CORE * core_count(texts.sparkSession), n_bytes / MIN_PART_BYTES
    )
    return math.ceil(max(n_bytes / part_bytes, min_parts))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    order_by: str = "doc_id",
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document, and write the ids ordered by the integer ``order_by``.

    Each range partition produces three flat little-endian files that can be memory-mapped: ``<stem>.bin`` with the
    token ids (16-bit if they all fit, otherwise 32-bit); ``<stem>.idx`` with each document's 64-bit offset plus the
    end offset; and ``<stem>.doc`` with the 64-bit document ids. The returned ``manifest`` table lists each part and
    its ``base``, the number of tokens in all preceding parts. It is written last and references only files from
    successful task attempts, so readers never see partial output from a lost executor. The number of parts scales
    with the corpus, so that they hold at most ``part_bytes`` of text on average.

    Null text is treated as empty and stored as just ``end_id``; long texts are not truncated. Every row is written:
    nulls in ``order_by`` sort first, and ties are broken by a hash of the text. Other columns are ignored, and empty
    input produces an empty manifest. Executors access ``folder`` through PyArrow; it must not already contain a
    manifest.
    """
    spark = docs.sparkSession
    folder = files.absolute_path(spark, folder)
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)
    dtype = "<u2" if max(Encoder(tokenizer).largest_id, end_id) < 1 << 16 else "<u4"
    get_encoder = _encoder_per_worker(spark, tokenizer)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, ENCODE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        task, encoder = TaskContext.get(), get_encoder()
        stem = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        filesystem, path = fs.FileSystem.from_uri(quote(f"{folder}/{stem}", safe="/:@"))
        n_docs = n_tokens = 0
        with (
            filesystem.open_output_stream(f"{path}.bin") as id_file,
            filesystem.open_output_stream(f"{path}.idx") as offset_file,
            filesystem.open_output_stream(f"{path}.doc") as doc_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.encode(batch["text"])
                end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
                id_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
                offset_file.write(end_offsets.astype("<u8"))
                doc_file.write(
                    batch["doc_id"].fill_null(MISSING_DOC_ID).to_numpy().astype("<i8")
                )
                n_docs, n_tokens = n_docs + batch.num_rows, int(end_offsets[-1])
        yield pa.record_batch(
            {
                "part": [task.partitionId()],
                "stem": [stem],
                "docs": [n_docs],
                "tokens": [n_tokens],
            }
        )

    key_cols = [
        column(name).cast("long") for name in dict.fromkeys(["doc_id", order_by])
    ]
    texts = docs.select(*key_cols, F.coalesce("text", F.lit("")).alias("text"))
    order = [column(order_by), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        _estimate_num_parts(texts, part_bytes), *order
    ).sortWithinPartitions(*order)
    with default_settings(spark, SMALL_BATCH_CONF):
        parts = sorted(
            sorted_texts.mapInArrow(
                write_part, "part long, stem string, docs long, tokens long"
            ).collect()
        )

    bases = accumulate((part.tokens for part in parts), initial=0)
    manifest_rows = [
        (part.part, part.stem, dtype, part.docs, part.tokens, base)
        for part, base in zip(parts, bases)
    ]
    manifest = create_local_dataframe(spark, manifest_rows, MANIFEST_SCHEMA)
    manifest.write.parquet(f"{folder}/manifest")
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_token_files` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    Files on a mounted file system are memory-mapped; files in remote storage are read in chunks.
    """
    folder = files.absolute_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(quote(folder, safe="/:@"))
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            stem = f"{path}/{part['stem']}"
            dtype = np.dtype(part["dtype"])
            with (
                open_file(f"{stem}.idx") as offset_file,
                open_file(f"{stem}.doc") as doc_file,
            ):
                offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(
                    np.int64
                )
                part_doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8").astype(
                    np.int64
                )
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // READ_TOKENS, prepend=-1)
            )
            with open_file(f"{stem}.bin") as id_file:
                if (
                    id_file.size() != part["n_tokens"] * dtype.itemsize
                    or len(part_doc_ids) != part["n_docs"]
                ):
                    raise OSError(
                        f"The files of {stem} do not have the sizes that the manifest gives"
                    )
                for start, end in pairwise([*chunk_starts, len(part_doc_ids)]):
                    bounds, doc_ids = offsets[start : end + 1], part_doc_ids[start:end]
                    id_buffer = id_file.read_buffer(
                        (bounds[-1] - bounds[0]) * dtype.itemsize
                    )
                    ids = np.frombuffer(id_buffer, dtype).astype("<u4")
                    buffers = [
                        None,
                        pa.py_buffer(4 * (bounds - bounds[0])),
                        pa.py_buffer(ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_ids, mask=doc_ids == MISSING_DOC_ID),
                            "start": part["base"] + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "ids": pa.Array.from_buffers(
                                pa.large_binary(), len(doc_ids), buffers
                            ).cast(pa.binary()),
                        }
                    )

    parts = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .repartition(target_task_count(spark))
    )
    return parts.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def count_tokens(
    docs: DataFrame,
    cache_dir: str,
    tokenizer: TokenizerFile,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, encoding only cache misses.

    The cache is a Parquet table keyed by the SHA-256 digests of the tokenizer version and the normalised content.
    Misses are deduplicated by digest before encoding, and their counts are appended. The cache is append-only, so
    an interrupted run is safe to retry.

    The content is ``text``, passed through ``normalise`` if provided, with null treated as empty. It is counted
    without truncation. Every row is returned, including those with null or duplicate ids. Other columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    content = F.coalesce(
        normalise(F.col("text")) if normalise else F.col("text"), F.lit("")
    )
    texts = repartition_if_small(
        docs.select("doc_id", content.alias("text"))
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Salt to spread skewed digests, even when ids are duplicated or null. The checkpoint keeps the salt stable.
    salt = F.pmod(
        F.hash(F.monotonically_increasing_id()), F.lit(target_task_count(spark))
    ).alias("salt")
    digests = checkpoint(
        texts.select(
            "doc_id",
            "digest",
            F.octet_length("text").cast("long").alias("n_bytes"),
            salt,
        )
    )

    files.make_folder(spark, cache_dir)
    is_current_version = F.col("tokenizer") == tokenizer.version
    cache = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(is_current_version)
    )
    distinct_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("chosen_id"))
    misses = checkpoint(
        distinct_digests.join(cache, "digest", "left_anti").withColumnRenamed(
            "digest", "missing"
        )
    )
    get_encoder = _encoder_per_worker(spark, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            _, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    if n_misses := misses.count():
        # Broadcast a small set of misses to avoid shuffling text. Otherwise shuffle once, by id, to avoid skew.
        strategy = (
            "broadcast"
            if n_misses * BYTES_PER_CACHE_MISS <= get_broadcast_threshold(spark)
            else "shuffle_hash"
        )
        join_condition = F.col("digest") == F.col("missing")
        if digests.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
            join_condition &= F.col("doc_id").eqNullSafe(F.col("chosen_id"))
        else:
            # Duplicate ids cannot identify one row. Use sort-based deduplication, which starts before the shuffle.
            texts = texts.dropDuplicates(["digest"])
        uncached_texts = texts.join(
            misses.hint(strategy), join_condition, "left_semi"
        ).select("digest", "text")
        new_counts = uncached_texts.mapInArrow(
            count_batch_tokens, "digest binary, n_tokens long"
        )
        new_entries = new_counts.withColumn("tokenizer", F.lit(tokenizer.version))
        new_entries.write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    updated_cache = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(is_current_version)
    )
    join_keys = digests.select("digest", "salt").distinct()
    counts = (
        join_keys.join(updated_cache, "digest")
        .groupBy("digest", "salt")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return digests.join(counts, ["digest", "salt"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's offset, token count and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_dir or new_folder_path(spark, "token_files")
    write_token_files(docs, folder, TokenizerFile.read(), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 1,024-token context window.

    The cache is stored in ``output_dir``, so later runs with the same directory encode only new texts.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(
        docs, output_dir or new_folder_path(spark, "token_counts"), TokenizerFile.read()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
