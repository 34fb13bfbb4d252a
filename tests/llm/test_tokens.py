import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import tokens
from tablewright.llm.tokens import (
    Encoder,
    TokenizerFile,
    count_tokens,
    read_token_files,
    write_token_files,
)
from tests.llm.texts import prose
from tests.support import assert_rows_equal

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE = TokenizerFile.read()
ENCODER = Encoder(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / tokens.DEFAULT_TOKENIZER))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0᠎  　'.,!<|>_09aZéß漢😀\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_distinct_pieces_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(["skipped", *texts])[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoder_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    for text in (prose(seed, 100) for seed in range(20)):
        assert (
            ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)
            and ENCODER.known.nbytes < 12_000
        )


def test_other_tokenizers_encode_full_texts():
    texts = ["Two  Words.\n", "", "<s> é"]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / "piece_bpe_32k.model")
    )
    word_tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))
    expected = {
        "piece_bpe_32k.model": sp_tokenizer.encode(texts),
        "word_bpe_49k.json": [
            encoding.ids
            for encoding in word_tokenizer.encode_batch(texts, add_special_tokens=False)
        ],
    }
    for file_name, expected_ids in expected.items():
        ids, offsets = Encoder(TokenizerFile.read(TOKENIZER_DIR / file_name)).encode(
            pa.array(texts)
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected_ids


def test_token_files_round_trip_in_order_and_ignore_failed_task_output(
    spark, documents, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (4, prose(0, 100_000)),
    ]
    rows += [(2**60 + i, prose(i, i)) for i in range(40)]
    output_dir = tmp_path / "token ids 100%"
    manifest = write_token_files(
        documents(rows[::-1]), str(output_dir), BYTE_BPE, end_id=2
    ).collect()
    (output_dir / "part-000000-999.bin").write_bytes(b"left by a lost executor")

    expected = [[*ids_of(text), 2] for _, text in rows]
    starts = np.cumsum([0, *map(len, expected)])
    written_ids = np.concatenate(
        [np.memmap(output_dir / f"{part.stem}.bin", "<u2", "r") for part in manifest]
    )
    offsets = [
        part.base + np.memmap(output_dir / f"{part.stem}.idx", "<u8", "r")[1:]
        for part in manifest
    ]
    assert len(manifest) > 1 and (written_ids == np.concatenate(expected)).all()
    assert (np.concatenate(offsets) == starts[1:]).all()
    expected_bytes = [np.array(ids, "<u4").tobytes() for ids in expected]
    doc_ids = [doc_id for doc_id, _ in rows]
    assert_rows_equal(
        read_token_files(spark, str(output_dir)),
        zip(doc_ids, starts.tolist(), map(len, expected), expected_bytes),
    )


def test_file_count_depends_on_corpus_size_not_shuffle_partitions(
    documents, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    for n_docs in (50, 150):
        docs_df = documents(
            [(doc_id, "word " * 19 + "ends") for doc_id in range(n_docs)]
        )
        manifest = write_token_files(
            docs_df, f"{tmp_path}/{n_docs}", BYTE_BPE, end_id=2, part_bytes=1000
        ).collect()
        assert (
            len(manifest) == n_docs // 10
            and sum(part.n_docs for part in manifest) == n_docs
        )


def test_writes_large_ids_as_uint32_and_rejects_existing_or_truncated_files(
    spark, documents, tmp_path
):
    (part,) = write_token_files(
        documents([(1, "a")]), str(tmp_path), BYTE_BPE, end_id=70_000
    ).collect()
    assert np.fromfile(tmp_path / f"{part.stem}.bin", "<u4").tolist() == [
        *ids_of("a"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents([]), str(tmp_path), BYTE_BPE, end_id=2)
    os.truncate(tmp_path / f"{part.stem}.bin", 4)
    with pytest.raises(PythonException, match="do not have the sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_empty_results(spark, documents, tmp_path):
    assert write_token_files(
        documents([]), f"{tmp_path}/ids", BYTE_BPE, end_id=2
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()
    assert count_tokens(documents([]), f"{tmp_path}/cache", BYTE_BPE).isEmpty()


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_count_tokens_handles_edge_cases(documents, tmp_path, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (3, "other"),
        (4, prose(0, 100_000)),
    ]
    rows += [(doc_id, "a hot copy") for doc_id in range(10, 60)]
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(documents(rows), str(tmp_path), BYTE_BPE), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, documents, tmp_path
):
    def run_and_count_cache_entries(rows, tokenizer=BYTE_BPE):
        count_tokens(documents(rows), str(tmp_path), tokenizer, normalise=F.trim)
        return spark.read.schema(tokens.CACHE_SCHEMA).parquet(str(tmp_path)).count()

    assert run_and_count_cache_entries([(1, "one"), (2, " one "), (3, "two")]) == 2
    assert run_and_count_cache_entries([(4, "one"), (5, "two")]) == 2
    assert run_and_count_cache_entries([(4, "one"), (6, "three")]) == 3
    assert (
        run_and_count_cache_entries(
            [(4, "one")], TokenizerFile.read(TOKENIZER_DIR / "piece_bpe_32k.model")
        )
        == 4
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_duplicate_rows_are_encoded_once(
    spark, documents, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    count_tokens(documents([(1, "known")]), str(tmp_path), BYTE_BPE)
    rows = [
        (None, "no id"),
        (1, "known"),
        (2, "a second epoch"),
        (2, "same id"),
        (3, "same id"),
    ] * 20
    counts_df = count_tokens(documents(rows), str(tmp_path), BYTE_BPE)
    assert_rows_equal(
        counts_df, [(doc_id, len(text), len(ids_of(text))) for doc_id, text in rows]
    )
    assert spark.read.schema(tokens.CACHE_SCHEMA).parquet(str(tmp_path)).count() == 4


def test_token_jobs_match_reference_tokenizer(spark, corpus_dir, corpus):
    encoded = [np.array([*ids_of(text), 2], "<u4") for text in corpus.text]
    sizes = list(map(len, encoded))
    starts = np.cumsum([0, *sizes]).tolist()
    assert_rows_equal(
        tokens.token_files(spark, corpus_dir),
        zip(corpus.doc_id, starts, sizes, map(zlib.crc32, encoded)),
    )
    assert_rows_equal(
        tokens.token_counts(spark, corpus_dir),
        [
            (doc.doc_id, len(doc.text.encode()), size - 1, size > 1025)
            for doc, size in zip(corpus.itertuples(), sizes)
        ],
    )
