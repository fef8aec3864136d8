"""Token counts, encoding and decoding against the tokenizers library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import bpe, piece_arrays, token_counts, word_arrays
from quarry.llm.tokenizer_file import read_tokenizer, vocabulary

JSON = read_tokenizer()
COUNTER = token_counts.TokenCounter(JSON)
LIBRARY = Tokenizer.from_str(JSON)
ODD = [
    "", " ", "  ", "a", "aaaaaaa aaaa", "it's  they'll\tgo\n\n now ", "x<|endoftext|> y <|endoftext|>", " a b",
    "naïve café 12½ ³ ٣٤", "日本語 テスト", "🙂🙂 x", "  a  b", "\x1c \x1f a", "ab" * 3000, "word " * 5000, "a   b \n  c", "\U0001dfff ꟑ",
]


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n\t'aethsn1"), max_size=60))
def test_any_text_is_cut_and_merged_like_the_library(text):
    texts = pa.array([text, None, text + "<|endof", "text|> " + text])
    got = [row for part in bpe._encoder(JSON).encode(texts) for row in part.to_pylist()]
    assert got == [library_ids(t or "") for t in texts.to_pylist()]
    assert COUNTER.count(texts).tolist() == list(map(len, got))


def test_long_words_merge_alike_on_both_ways():
    encoder = bpe._encoder(JSON)
    for word in vocabulary(JSON).words("abcabcabdthethethe" * 12):
        assert encoder.merge_short(word) == encoder.merge_long(word)


def test_little_memory_gives_the_same_ids(monkeypatch):
    """Pieces that displace each other, and ids that are forgotten between slices, are worked out again."""
    monkeypatch.setattr(piece_arrays, "SLOTS", 8)
    monkeypatch.setattr(bpe, "REMEMBERED_IDS", 10)
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 40)
    texts = pa.array([f"word{k % 7} of {k % 5}, and\u00a0 more\u3000 x{k} caf\u00e9 {t}" for k, t in enumerate(ODD * 3)])
    got = [row for part in bpe.Encoder(JSON).encode(texts) for row in part.to_pylist()]
    assert got == list(map(library_ids, texts.to_pylist()))
    assert token_counts.TokenCounter(JSON).count(texts).tolist() == list(map(len, got))


def test_odd_rows(spark):
    rows = [(k, t, "x") for k, t in enumerate([*ODD, None])] + [(None, "null id", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counted = token_counts.token_counts(docs, JSON).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in counted) == sorted(
        (k or -1, len((t or "").encode()), len(library_ids(t or ""))) for k, t, _ in rows
    )
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {tuple(r) for r in bpe.round_trip(docs, JSON).collect()}
    assert got == {
        (k, len(i := library_ids(t or "")), sha(",".join(map(str, i))), sha(LIBRARY.decode(i, skip_special_tokens=False)))
        for k, t, _ in rows
    }


@pytest.mark.parametrize("job", [token_counts.token_counts, bpe.round_trip])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string"), JSON).count() == 0
