import os
import zlib
from itertools import batched

import pyarrow as pa
import pytest
import regex
import zstandard

from tablewright.llm.language import fit_dictionaries, identify_language, language_id
from tests.llm.texts import SYLLABLES, prose
from tests.support import assert_rows_equal, load, to_pandas

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LANGUAGE_SAMPLES = {
    language: prose(0, 2000, language).encode() for language in SYLLABLES
}


def test_held_out_accuracy(spark):
    # Only the largest dataset has enough misclassifications to show that rejection improves accuracy.
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    corpus = load(corpus_dir, "documents").sort_values("doc_id", ignore_index=True)
    result = to_pandas(language_id(spark, corpus_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus.doc_id
    ]
    is_correct = (result.lang_pred == corpus.lang)[result.held_out]
    assert (
        is_correct.mean() > 0.99
        and is_correct[~result.rejected].mean() > is_correct.mean()
    )
    assert result.rejected.mean() < 0.02 and result.score.between(0, 1).all()


def test_dictionaries_are_bounded_deterministic_and_skip_invalid_rows(cluttered):
    rows = [
        (doc_id, prose(doc_id, 300, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 9)
    ]
    edge_cases = [
        (100, None, "void"),
        (101, "12 34", "digits"),
        (102, "no language", None),
        (None, "no id", "lost"),
        rows[0],
    ]
    dictionaries = fit_dictionaries(
        cluttered(LABELLED_DOCUMENT_SCHEMA, rows + edge_cases[:-1]),
        docs_per_language=4,
        dictionary_bytes=3000,
    )
    assert dictionaries == fit_dictionaries(
        cluttered(LABELLED_DOCUMENT_SCHEMA, rows[::-1]),
        docs_per_language=4,
        dictionary_bytes=3000,
    )
    assert dictionaries.keys() == SYLLABLES.keys() and all(
        2000 < len(content) <= 3000 for content in dictionaries.values()
    )
    assert fit_dictionaries(
        cluttered(LABELLED_DOCUMENT_SCHEMA, edge_cases * 2)
    ).keys() == {"north"}


def test_uses_full_text_and_marks_texts_without_letters_undetermined(documents):
    mixed_text = prose(1, 5_000, "north") + prose(2, 60_000, "south")
    rows = [
        (1, mixed_text),
        (None, prose(3, 30, "east").upper()),
        (2, None),
        (3, ""),
        (4, "12 ?! ́"),
        (2, None),
    ]
    expected = [
        (1, "south", False),
        (None, "east", False),
        *[(doc_id, "und", True) for doc_id in (2, 2, 3, 4)],
    ]
    assert_rows_equal(
        identify_language(documents(rows), LANGUAGE_SAMPLES).select(
            "doc_id", "lang_pred", "rejected"
        ),
        expected,
    )


def test_identifies_language_from_two_words(documents):
    rows = [(doc_id, prose(doc_id, 2, "south")) for doc_id in range(1, 41)]
    result = to_pandas(identify_language(documents(rows), LANGUAGE_SAMPLES), "doc_id")
    assert ((result.lang_pred == "south") & ~result.rejected).mean() >= 0.9


def test_rejects_low_margin_and_breaks_ties_alphabetically(documents):
    docs = documents([(1, prose(1, 200))])
    output_columns = ["lang_pred", "score", "rejected"]
    identical_dictionaries = {
        "b": LANGUAGE_SAMPLES["south"],
        "a": LANGUAGE_SAMPLES["south"],
    }
    assert_rows_equal(
        identify_language(docs, identical_dictionaries).select(output_columns),
        [("a", 0.0, True)],
    )
    assert_rows_equal(
        identify_language(docs, {"b": LANGUAGE_SAMPLES["south"]}).select(
            output_columns
        ),
        [("b", 1.0, False)],
    )
    assert (
        identify_language(documents([(1, "これは知らない言葉です")]), LANGUAGE_SAMPLES)
        .first()
        .rejected
    )


def test_empty_input(cluttered, documents):
    assert fit_dictionaries(cluttered(LABELLED_DOCUMENT_SCHEMA, [])) == {}
    assert identify_language(documents([]), LANGUAGE_SAMPLES).isEmpty()
    assert_rows_equal(
        identify_language(documents([(1, "text")]), {}).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_job_matches_python_reference(spark, corpus_dir, corpus):
    train_docs = corpus[
        [zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in corpus.doc_id]
    ]
    dictionaries = fit_dictionaries(
        spark.createDataFrame(pa.table(train_docs[["doc_id", "text", "lang"]]))
    )
    window_log = (max(map(len, dictionaries.values())) + 2048).bit_length()
    search_params = {
        "strategy": zstandard.STRATEGY_GREEDY,
        "min_match": 4,
        "search_log": 4,
        "hash_log": 17,
        "chain_log": 17,
    }
    zstd_params = zstandard.ZstdCompressionParameters(
        window_log=window_log, write_content_size=False, **search_params
    )
    compressors = {}
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=zstd_params)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=zstd_params
        ).compress

    def predict_language(text):
        normalised = " ".join(regex.findall(r"[\p{L}\p{M}]+", text.lower())).encode()
        chunks = [
            b" " + bytes(chunk) + b" " * 32 for chunk in batched(normalised, 2048)
        ]
        sizes = sorted(
            (sum(len(compress(chunk)) for chunk in chunks), lang)
            for lang, compress in compressors.items()
        )
        return (
            (sizes[0][1], 1 - sizes[0][0] / sizes[1][0]) if normalised else ("und", 0.0)
        )

    expected = [
        (doc_id, *predict_language(text))
        for doc_id, text in zip(corpus.doc_id, corpus.text)
    ]
    assert_rows_equal(
        language_id(spark, corpus_dir).select("doc_id", "lang_pred", "score"), expected
    )


def test_raises_when_max_languages_is_exceeded(cluttered):
    docs = cluttered(
        LABELLED_DOCUMENT_SCHEMA,
        [(doc_id, "some words", f"language {doc_id}") for doc_id in range(3)],
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_dictionaries(docs, max_languages=2)
