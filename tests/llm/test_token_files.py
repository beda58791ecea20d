"""Token files: exact round trips, and ids equal to the tokenizer's own."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm.packed_ids import BLOCK, pack_file, read_range, unpack_file
from quarry.llm.token_files import arrow_uri, default_tokenizer, read_token_files, write_token_files
from quarry.llm.word_pieces import WordEncoder
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32])
@pytest.mark.parametrize("n", [0, 1, 5, BLOCK, 3 * BLOCK + 7])
def test_packed_ids_come_back(n, high):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
    ids[::97] = rng.integers(0, 2**32, len(ids[::97]), dtype=np.uint64).astype(np.uint32)
    lengths = [n // 3, 0, n - n // 3]
    data = pack_file([5, None, -1], lengths, ids)
    back = list(unpack_file(data))
    assert [d for d, _ in back] == [5, None, -1] and [len(x) for _, x in back] == lengths
    assert np.array_equal(np.concatenate([x for _, x in back]), ids)
    assert np.array_equal(read_range(data, n // 4, n // 2), ids[n // 4 : n // 2])


@cache
def plain_tokenizer():
    return Tokenizer.from_file(default_tokenizer())


ODD_WORDS = st.sampled_from(
    ["word", "Word,", "it's", "don'T.", "x.,", "…,", "a1b2", "É́", "é", "ΟΔΟΣ", "İ", "ß", "<|endoftext|>", "<|ENDOFTEXT|>",
     "\x1c", "\x85", " ", "　", "½.", "_a_", "#$%", "漢字。", "\U0001f600!", "K", "ǅ", "'s", "|'s"]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(ODD_WORDS, st.text(max_size=6)), max_size=12), st.sampled_from(["", " ", "\n\t"]))
def test_word_ids_equal_the_tokenizer(parts, gap):
    text = gap.join(parts)
    ids = np.frombuffer(WordEncoder.of(default_tokenizer()).encode(text), "<u4").tolist()
    assert ids == plain_tokenizer().encode(text, add_special_tokens=False).ids


def test_words_of_letters_go_straight_to_the_model():
    text = "unmet wörterß élève, ſlovo ŉ привет λόγος ΆΈ ʰʱ. " + "".join(map(chr, range(0x250, 0x2B0)))
    encoder = WordEncoder(default_tokenizer())
    whole, slow = encoder._tokenizer, []
    encoder._encoded = lambda word: slow.append(word) or WordEncoder._encoded(encoder, word)
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids
    assert slow == [",", "."]


def test_files_hold_every_document_in_order(spark, tmp_path):
    docs = with_clashing_columns(odd_documents(spark, ["Some more Text, with words."] * 3), "start", "n_ids")
    folder = str(tmp_path / "ids")
    write_token_files(docs, folder, default_tokenizer())
    encode = lambda t: np.array([*plain_tokenizer().encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    expected = sorted(((-1 if r.doc_id is None else r.doc_id), len(encode(r.text)) // 4, zlib.crc32(encode(r.text))) for r in docs.collect())
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_an_empty_table_gives_no_files(spark, tmp_path):
    folder = str(tmp_path / "ids")
    assert write_token_files(spark.createDataFrame([], SCHEMA), folder, default_tokenizer()).count() == 0
    assert read_token_files(spark, folder).count() == 0


def test_folders_are_named_as_arrow_knows_them():
    assert arrow_uri("s3a://bucket/corpus") == "s3://bucket/corpus"
    assert arrow_uri("file:/data/corpus") == arrow_uri("file:///data/corpus") == "/data/corpus"
    assert arrow_uri("hdfs://name/corpus") == "hdfs://name/corpus"
