"""Secrets: patterns against plain matching, decoding against all paths, and what the field finds by itself."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylytics.llm import secrets
from staylytics.llm.jobs import document_secrets

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "assign") for m in re.finditer(ASSIGNED, text, re.A | re.I) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "SECRET", "apikey", "=", ": ", '"', " ", "é", "ſecret", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "zz", "."]),
                max_size=12).map("".join))
def test_patterns_find_what_plain_matching_finds(text):
    assert secrets.pattern_spans(text) == plain_spans(text)


def test_names_are_matched_only_in_texts_that_hold_one(monkeypatch):
    read = []

    class Recorded:
        def finditer(self, text):
            read.append(text)
            return re.finditer(ASSIGNED, text, re.A | re.I)

    monkeypatch.setattr(secrets, "ASSIGNED", Recorded())
    # Made-up values; the second text has a Kelvin sign and the third a long s, which the names don't match.
    texts = ["İ API_KEY: abc123xyz", "api_\u212aey=abc123xyz", "\u017fecret=abc123xyz", "rooms: 12, price = 80", ""]
    assert [secrets.pattern_spans(t) for t in texts] == [[(2, 20, "assign")], [], [], [], []]
    assert read == texts[:2]


def test_remembered_tokens_keep_their_shape_and_name():
    tagger = secrets.Tagger(None)
    for token in ("a", ";", "é", "...", "Room", "x7Gq-19", "price/night"):
        assert divmod(tagger[token], secrets.BUCKETS) == (secrets.shape(token), secrets.name_of(token))
        assert (secrets.shape(token) < secrets.MARKS) == (len(token) == 1) and secrets.name_of(token) > 0


@pytest.fixture(scope="module")
def split(spark, data_dir):
    """A field learned from three quarters of the documents, and the texts of the others."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text <> ''")
    held_out = [r["text"] for r in docs.where("doc_id % 4 = 0").select("text").collect()]
    return secrets.fit(secrets.excerpts(docs.where("doc_id % 4 <> 0"))), held_out


def test_field_finds_made_up_secrets_in_new_texts_and_leaves_the_rest(split):
    field, texts = split
    tagger, rng = secrets.Tagger(field), np.random.default_rng(11)
    assert sum(len(tagged) for text, tagged in zip(texts, tagger.spans(texts)) if not plain_spans(text)) <= 1
    found = planted = 0
    for text in texts:
        # A made-up password in a wording that no pattern knows.
        value, gap = secrets._made_up_value(rng), text.find(" ", len(text) // 2)
        if gap >= 0:
            start = gap + len(" the password is ")
            spans = tagger.spans([f"{text[:gap]} the password is {value}{text[gap:]}"])[0]
            planted, found = planted + 1, found + any(s < start + len(value) and e > start for s, e in spans)
    assert planted > 100 and found >= 0.9 * planted


def test_decoding_equals_the_best_of_all_paths(split):
    field, rng = split[0], np.random.default_rng(3)
    for _ in range(60):
        scores = rng.normal(0, 2, (6, 3))
        scores[:, 0] += 1

        def value(path):
            steps = zip([0, *path], [*path, 0])
            return sum(scores[i, t] for i, t in enumerate(path)) + sum(field.after[a, b] for a, b in steps)

        best = max(product(range(3), repeat=6), key=value)
        assert tuple(field.best_tags(scores)) == best
        assert not any(tag for tag, outside in zip(best, field.certainly_outside(scores)) if outside)


def test_odd_rows(spark, split):
    key = "0123456789abcdef01234567"  # made up
    rows = [(None, f"x {key}", 1), (1, None, 2), (1, "", 3), (2, "é " * 50_000 + key, 4), (2, "é " * 50_000 + key, 4)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int"), split[0]).collect()
    assert [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found] == [
        (None, [(2, 26, "hex")]), (1, []), (1, []), (2, [(100_000, 100_024, "hex")]), (2, [(100_000, 100_024, "hex")])]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(empty, secrets.fit(secrets.excerpts(empty))).count() == 0


def test_document_report(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r["n_hex"] for r in rows) > 0
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s and not s.startswith("tagged")] == written
