from collections import Counter
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.mixing import mix_sources
from tablewright.llm.tokens import TokenizerFile, read_token_files
from tests.llm.texts import prose, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose("question", 30)


@pytest.fixture
def folder(table, tmp_path):
    table("item_id long, text string", (1, QUESTION)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, cluttered, folder, reports):
    clean = [
        (n, prose(n, 200, lang), lang, f"s{n % 3}", 0)
        for n, lang in enumerate(["north", "south"] * 15)
    ]
    edge_cases = [
        (30, prose(30, 60_000), "south", "s2", 0),
        (None, prose(31, 200), None, None, None),
        clean[5],
    ]
    invalid = [
        (40, None, "north", "s0", 0),
        (41, "", None, "s0", 0),
        (42, "1 2 3", "south", "s0", 0),
    ]
    duplicates = [
        (50, *clean[0][1:]),
        (51, clean[1][1] + "one more word", *clean[1][2:]),
    ]
    contaminated = [(60, prose(60, 200) + QUESTION, "south", "s0", 0)]
    cluttered(
        DOCUMENT_SCHEMA, clean + edge_cases + invalid + duplicates + contaminated
    ).write.parquet(f"{folder}/documents.parquet")

    index = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    stage_outputs = [
        spark.read.parquet(line.split(" is in ")[1])
        for line in reports.messages
        if line.startswith("Stage")
    ]
    columns = corpus_pipeline.DOCUMENT_COLUMNS
    assert [df.columns for df in stage_outputs[:-1]] == [
        columns,
        columns,
        columns,
        [*columns, "mix_position"],
    ]
    identified, deduplicated, decontaminated, mixed = (
        df.collect() for df in stage_outputs[:-1]
    )
    assert Counter(identified) == Counter(
        clean + edge_cases + duplicates + contaminated
    )
    assert Counter(deduplicated) == Counter(clean + edge_cases + contaminated)
    assert Counter(decontaminated) == Counter(clean + edge_cases)

    words_in, words_out = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, abs=2) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert [row.doc_id for row in index] == [
        row.doc_id for row in sorted(mixed, key=lambda row: row.mix_position)
    ]
    assert [row.start for row in index] == [0] + [
        row.start + row.n_tokens for row in index[:-1]
    ]


def test_token_files_preserve_mix_per_shard_and_mark_passage_boundaries(
    spark, table, folder, reports, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "mix_sources",
        partial(mix_sources, block_words=32, shard_blocks=400),
    )
    doc_specs = [("aaaaabbc"[n % 8], 20 + n % 50) for n in range(800)] + [("b", 2000)]
    rows = [
        (n, " ".join(f"{source}:{i}" for i in range(size)), None, source, 0)
        for n, (source, size) in enumerate(doc_specs)
    ]
    corpus_pipeline.mix_to_weights(
        spark, table(DOCUMENT_SCHEMA, *rows), folder
    ).write.parquet(f"{folder}/mixed")
    corpus_pipeline.store_token_ids(
        spark, spark.read.parquet(f"{folder}/mixed"), folder
    )

    token_rows = (
        read_token_files(spark, reports.messages[-1].split(" are in ")[1])
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_buffer(TokenizerFile.read().content)
    sources = []
    for row in token_rows:
        *token_ids, last_token_id = np.frombuffer(row.ids, "<u4").tolist()
        word_sources, positions = zip(
            *(word.split(":") for word in tokenizer.decode(token_ids).split())
        )
        assert (
            last_token_id == corpus_pipeline.END_OF_DOCUMENT
            and (np.diff(list(map(int, positions))) == 1).all()
        )
        sources += word_sources
    *full_shards, _ = batched(sources, 32 * 400)
    assert len(full_shards) == 4
    for shard in full_shards:
        assert [shard.count(source) / len(shard) for source in "abc"] == pytest.approx(
            [5 / 8, 2 / 8, 1 / 8], abs=0.08
        )
    assert sum(
        row.doc_id == next_row.doc_id for row, next_row in pairwise(token_rows)
    ) < 0.01 * len(token_rows)


def test_drops_same_documents_above_broadcast_limit(
    spark, cluttered, folder, monkeypatch, no_broadcast
):
    monkeypatch.setattr(corpus_pipeline, "MAX_BROADCAST_IDS", 0)
    texts = {1: prose(1, 50), 2: prose(1, 50), 3: QUESTION, None: prose(2, 50)}
    docs = cluttered(
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in texts.items()],
    )
    filtered = corpus_pipeline.drop_contaminated(
        spark, corpus_pipeline.drop_near_copies(spark, docs, folder), folder
    )
    assert Counter(row.doc_id for row in filtered.collect()) == {1: 1, None: 1}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_empty_input_and_all_null_row(
    spark, cluttered, folder, name, stage
):
    assert stage(spark, cluttered(DOCUMENT_SCHEMA, []), folder).isEmpty()
    output_count = stage(
        spark, cluttered(DOCUMENT_SCHEMA, [(None,) * 5]), folder
    ).count()
    assert output_count == (0 if name in ("language_id", "source_mix") else 1)
