"""Aligned tokens against texts that are tokenised whole and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylytics.llm import token_alignment
from staylytics.llm.jobs import tokenizer_file

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Made-up texts: letters of several bytes, single-byte tokens, odd white space, tokens' own names.
TEXTS = [
    None, "", " ", "  ", "a", "The cat sat. The cat slept.", "Ünï çødé ñandú", "日本語のテキスト 龘龘 龘", "👩‍👩‍👧 family 👍🏽 ok",
    "one\ntwo \n three\n\n four", "tail ", "  head", "\n \n", "tab\t tab \t", "<|endoftext|> <s> </s> <0x41>", "under▁score is not kept",
    "x" * 500, "the " * 300, "nul\0 byte", "a b c", "﻿bom", "The cat sat. The cat slept.",
]


@pytest.fixture(scope="module")
def tools():
    a = Tokenizer.from_str(tokenizer_file())
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def known():
    return token_alignment.WordAlignments(tokenizer_file(), (FOLDER / "piece_bpe_32k.model").read_bytes())


def whole_text(tools, text: str | None) -> list[tuple[tuple, tuple]]:
    """Groups of a text, from the bytes its tokens decode to; none if they don't give the text back."""
    if not text:
        return []
    a, b = tools
    letters = token_alignment._byte_of_letter()
    streams = []
    for ids, decode in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                        (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode())):
        parts = [decode(i) for i in ids]
        if b"".join(parts) != (" " + text).encode():
            return []
        streams.append(list(zip(np.cumsum([len(p) for p in parts]).tolist(), ids)))
    cuts = sorted({end for end, _ in streams[0]} & {end for end, _ in streams[1]})
    return [tuple(tuple(i for end, i in stream if low < end <= high) for stream in streams) for low, high in zip([0, *cuts], cuts)]


def expected(tools, texts: list[str | None]) -> list[tuple]:
    grouped = [whole_text(tools, t) for t in texts]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in grouped]
    docs = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), count in docs.items():
        highest[a] = max(count, highest.get(a, 0))
    out = []
    for groups, found in zip(grouped, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
                    sum(n for (a, b), n in found.items() if docs[a, b] == highest[a]), sum(n * docs[p] for p, n in found.items()),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def aligned(spark, rows: list[tuple], schema: str = "doc_id long, text string") -> list[tuple]:
    docs = spark.createDataFrame(rows, schema)
    found = token_alignment.align(docs, tokenizer_file(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_equals_texts_tokenised_whole(spark, tools, sf0001):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    found = aligned(spark, list(enumerate(texts)))
    assert found == sorted(((i, *row) for i, row in enumerate(expected(tools, texts))), key=str)


def test_small_batches_and_forgotten_words_change_nothing(spark, monkeypatch):
    rows = list(enumerate(TEXTS))
    whole = aligned(spark, rows)
    monkeypatch.setattr(token_alignment, "WORDS_PER_BATCH", 3)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 2)
    assert aligned(spark, rows) == whole


def test_repeated_rows_null_ids_and_clashing_columns(spark, tools):
    rows = [(None, "a b", "x", 1), (7, "a b", "y", 2), (7, "a b", "y", 2)]
    found = aligned(spark, rows, "doc_id long, text string, pair string, count int")
    assert [r[0] for r in found] == [7, 7, None] and {r[1:] for r in found} == set(expected(tools, ["a b"] * 3))
    assert aligned(spark, []) == []


def test_very_long_white_space(tools, known):
    text = "a" + "\n" * 1_200_000 + "b"
    words = token_alignment.words_of(text)
    known.learn(words)
    a, b = tools
    found = sum(known.counts[known[w]] for w in words).tolist()
    assert found[:2] == [len(a.encode(" " + text, add_special_tokens=False).ids), len(b.encode(text))]


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t ab1.,é龘👍▁'<>"), min_size=1, max_size=40))
def test_words_align_as_in_their_text(tools, known, text):
    words = token_alignment.words_of(text)
    known.learn(words)
    found = "".join(known.groups[known[w]] for w in words)[:-1]
    if any(known.counts[known[w], 0] < 0 for w in words):
        found = ""
    assert found == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in whole_text(tools, text))
