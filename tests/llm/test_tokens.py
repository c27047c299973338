"""Piece-wise and spliced encoding agree with encoding each text whole."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import queries, tokens
from tillroll.sources.tables import read_table
from tests.conftest import table_dir

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ODD = ["", " ", "  a", "a  b", "don't 'll 's'x", "x<|endoftext|> y", "<|ENDOFTEXT|>a", "a  b  c", "　 x",
       "Ünï códe,́ é. ñ", "a\n\n  b\t c ", "x" * 300, "1234,5 .6", "ſK İ ΑΣ ΑΣ.", "日本語 の テキスト。", "a\x1c b\x85 c\x7f d", "🎉🎉 !", "a ", "'", " '"]


def encoder(name: str) -> tokens.PieceTokenizer:
    return tokens.piece_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def assert_same(name: str, texts: list[str | None]) -> None:
    own = encoder(name)
    ids, first = own.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    assert_same(name, [None, *ODD, *(a + b for a in ODD for b in ODD)])


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("aBsé ',.!\n\t ́ 1²<|> ñ漢"), max_size=25), min_size=1, max_size=8))
def test_any_text(name, texts):
    assert_same(name, texts)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aBs ',.!\n\t1é<|>"), max_size=300), st.integers(40, 80), st.integers(1, 40))
def test_spliced_counts(text, chunk, overlap):
    own = encoder(FILES[0]).tokenizer
    for whole in (text, text + "<|endoftext|>" + text, text + "b" * 200 + text):
        assert tokens.count_spliced(own, whole, chunk, overlap) == len(own.encode(whole, add_special_tokens=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_counts(spark, folder):
    own = encoder(FILES[0]).tokenizer
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, table_dir(folder), "documents").collect()}
    for row in queries.document_tokens(spark, table_dir(folder)).collect():
        n = len(own.encode(texts[row["doc_id"]], add_special_tokens=False))
        assert row[1:] == (len(texts[row["doc_id"]].encode()), n, n > 1024)


def test_full_cache_keeps_the_latest_pieces(monkeypatch):
    """Common words are not encoded again whenever the cache is full, and ids stay right."""
    monkeypatch.setattr(tokens, "MOST_PIECES", 50)
    own = tokens.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learned, learn = [], own._learn
    monkeypatch.setattr(own, "_learn", lambda data, starts, ends: (learned.extend(data[a:b].tobytes() for a, b in zip(starts, ends)), learn(data, starts, ends)))
    for at in range(0, 400, 20):
        text = "common words " + " ".join(f"rare{'x' * (i % 7)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(at, at + 20))
        ids, _ = own.encode(pa.array([text]))
        assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(own.known) <= 50
    assert learned.count(b"common") == 1
