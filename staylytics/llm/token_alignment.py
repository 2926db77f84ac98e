"""Which tokens of one vocabulary stand for which of another, text by text and corpus-wide.

Both tokenizers read the same text.  Where a token of each ends at the same
byte, the text is cut; between two cuts lies a group of tokens that stand for
each other.  Tokens end where the bytes that they and all tokens before them
decode to add up to.

Neither tokenizer joins anything across a single space between two words, so
words are aligned once and remembered, many at a time.

How many documents link a pair of tokens is counted without writing out every
document's pairs: a batch of documents lists its distinct pairs once, asks for
their counts, and looks the documents' pairs up in the answer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylytics.llm.packing import TokenBytes, _byte_of_letter
from staylytics.workspace import run_folder

REMEMBERED_WORDS = 600_000
WORDS_PER_BATCH = 500_000
CHARACTERS_AT_ONCE = 20_000
# The faster reader of a fails on about a million white space characters in a row.
FAST_CHARACTERS = 200_000

#: A pair of tokens is one number; this many of its low bits hold the token of b.
B_BITS = 24

#: A space between two words, where neither tokenizer joins anything.
BETWEEN_WORDS = re.compile(r"(?<! ) (?=\S)")
#: A space that is none of these.
OTHER_SPACE = re.compile(r" (?:\s|\Z)")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def words_of(text: str | None) -> list[str]:
    """The parts of a text that both tokenizers read on their own, each without the space before it."""
    if not text:
        return []
    text = f" {text}"
    # Few texts have other spaces, and plain splitting is faster.
    first, *words = BETWEEN_WORDS.split(text) if OTHER_SPACE.search(text) else text.split(" ")
    return [first[1:], *words] if first else words


def _repeat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(before - starts, lengths)


def _distinct(major: np.ndarray, minor: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two columns in order, with the sum of their weights, or how often each occurs."""
    bits = int(minor.max(initial=0)).bit_length()
    key = major << bits | minor
    if weight is None:
        key = np.sort(key)
    else:
        order = np.argsort(key)
        key, weight = key[order], weight[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    if weight is None:
        total = np.diff(np.r_[first, len(key)])
    else:
        total = np.add.reduceat(weight, first) if len(first) else weight
    return key[first] >> bits, key[first] & (1 << bits) - 1, total


class WordAlignments(dict):
    """Index of every word seen, and by index its counts, its groups as text and its linked pairs.

    The counts of a word that a tokenizer doesn't give back as it was are -1."""

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        super().__init__()
        self.a, self.a_fast = Tokenizer.from_str(byte_level_json), TokenBytes(byte_level_json).encoding
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=sentencepiece_model)
        letters = _byte_of_letter()
        self.a_bytes = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # Every id as text with what follows it: first ids of a within a group, then its last, then the same for b.
        sizes = [(len(self.a_bytes), ","), (len(self.a_bytes), "|"), (len(self.b_bytes), ","), (len(self.b_bytes), ";")]
        self.written = np.array([f"{i}{mark}" for size, mark in sizes for i in range(size)], object)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.n_pairs, self.pairs, self.links = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: list[str]) -> None:
        """Align the words not seen yet."""
        new = dict.fromkeys(filterfalse(self.__contains__, words))
        # White space at the edges of a text could join with that of its neighbours here.
        joined, size, found = [], 0, []
        for word in new:
            if word[0].isspace() or word[-1] == " ":
                found.append(([word], *self._align([word])))
                continue
            joined.append(word)
            size += len(word) + 1
            if size >= CHARACTERS_AT_ONCE:
                found.append((joined, *self._align(joined)))
                joined, size = [], 0
        if joined:
            found.append((joined, *self._align(joined)))
        for words_found, *_ in found:
            self.update(zip(words_found, range(len(self), len(self) + len(words_found))))
        if found:
            _, counts, groups, n_pairs, pairs, links = zip(*found)
            self.groups.extend(text for texts in groups for text in texts)
            self.counts = np.concatenate([self.counts, *counts])
            self.n_pairs = np.concatenate([self.n_pairs, *n_pairs])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.links = np.concatenate([self.links, *links])

    def _align(self, words: list[str]) -> tuple:
        """Counts, groups, number of pairs, pairs and their links of words that are read as one text."""
        text = " " + " ".join(words)
        fast = len(text) <= FAST_CHARACTERS
        a = self.a_fast.encode_ordinary(text) if fast else self.a.encode(text, add_special_tokens=False).ids
        b, whole = self.b.encode(text[1:]), text.encode()
        if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
            if len(words) == 1:
                return np.full((1, 4), -1), [""], np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            half = len(words) // 2
            left, right = self._align(words[:half]), self._align(words[half:])
            return tuple(x + y if isinstance(x, list) else np.concatenate([x, y]) for x, y in zip(left, right))

        a_ids, b_ids = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        word_of_group = np.searchsorted(word_ends, cuts)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)

        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        counts = np.stack([np.bincount(word_of_group, v, len(words)) for v in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], axis=1)
        texts = self._texts(a_group, a_ids, b_group, b_ids, np.cumsum(counts[:, :2].sum(axis=1)).astype(np.int64))
        return counts.astype(np.int64), texts, *self._pairs(a_group, a_ids, b_group, b_ids, word_of_group, len(words))

    def _texts(self, a_group, a_ids, b_group, b_ids, ends: np.ndarray) -> list[str]:
        """The groups of each word as text, ids of a before those of b; ``ends`` counts the tokens up to each word's end."""
        a_last, b_last = np.r_[a_group[1:] != a_group[:-1], True], np.r_[b_group[1:] != b_group[:-1], True]
        written = np.concatenate([a_ids + a_last * len(self.a_bytes), b_ids + 2 * len(self.a_bytes) + b_last * len(self.b_bytes)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        tokens = self.written[written[order]].tolist()
        return ["".join(tokens[start:end]) for start, end in zip([0, *ends.tolist()], ends.tolist())]

    @staticmethod
    def _pairs(a_group, a_ids, b_group, b_ids, word_of_group, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of distinct pairs per word, the pairs, and how many links each has."""
        groups = len(word_of_group)
        group_a, a, times_a = _distinct(a_group, a_ids)
        group_b, b, times_b = _distinct(b_group, b_ids)
        partners = np.bincount(group_b, minlength=groups)
        first_b = np.cumsum(partners) - partners
        each = np.repeat(np.arange(len(a)), partners[group_a])
        other = _repeat_ranges(first_b[group_a], partners[group_a])
        word, pair, links = _distinct(word_of_group[group_a[each]], a[each] << B_BITS | b[other], times_a[each] * times_b[other])
        return np.bincount(word, minlength=words), pair, links


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()), ("batch", pa.string()),
    ("at", pa.list_(pa.int32())), ("links", pa.list_(pa.int32())), ("pair", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))])
_COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, batch string, "
            "at array<int>, links array<int>, pair array<long>, docs array<int>")


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), values.astype(np.int32))


def _batch(known: WordAlignments, name: str, ids: list, texts: list[list[str]]) -> list[pa.RecordBatch]:
    """One row per document, its pairs as places in the list of the batch, and one row with that list."""
    every = list(chain.from_iterable(texts))
    known.learn(every)
    places = list(map(known.__getitem__, every))
    word, ends = np.array(places, np.int64), np.cumsum([len(words) for words in texts])
    doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    counts = np.stack([np.bincount(doc, known.counts[word, i], len(texts)) for i in range(4)], axis=1).astype(np.int64)
    altered = np.bincount(doc, known.counts[word, 0] < 0, len(texts)) > 0
    counts[altered] = 0
    hashes = ["" if not words or gone else
              hashlib.sha256("".join(map(known.groups.__getitem__, places[end - len(words) : end]))[:-1].encode()).hexdigest()
              for words, gone, end in zip(texts, altered, ends.tolist())]

    doc, word, times = _distinct(doc[~altered[doc]], word[~altered[doc]])
    here = np.flatnonzero(np.bincount(word))
    first = np.cumsum(known.n_pairs) - known.n_pairs
    listed = _repeat_ranges(first[here], known.n_pairs[here])
    pairs, place = np.unique(known.pairs[listed], return_inverse=True)
    place_of = np.cumsum(known.n_pairs[here]) - known.n_pairs[here]
    mine, each = known.n_pairs[word], np.repeat(np.arange(len(word)), known.n_pairs[word])
    links = known.links[_repeat_ranges(first[word], mine)] * times[each]
    doc, at, links = _distinct(doc[each], place[_repeat_ranges(place_of[np.searchsorted(here, word)], mine)], links)

    own = np.bincount(doc, minlength=len(texts))
    rows = {"doc_id": ids, **dict(zip(COUNTS, counts.T)), "groups_sha256": hashes, "batch": [name] * len(texts),
            "at": _lists(at, own), "links": _lists(links, own), "pair": pa.nulls(len(texts)), "docs": pa.nulls(len(texts))}
    asked = {"batch": name, "pair": pairs, "docs": np.bincount(at, minlength=len(pairs))}
    return [pa.record_batch([pa.array(rows[f.name], f.type) for f in _SCHEMA], schema=_SCHEMA),
            pa.RecordBatch.from_pylist([asked], schema=_SCHEMA)]


def _totals(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the counts of each document's pairs, and its links whose pair is the commonest of its a token."""
    count, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), bool)
    place = answers["place"].to_numpy()
    count[place], best[place] = answers["count"].to_numpy(), answers["best"].to_numpy()
    lists = docs["at"].combine_chunks()
    doc = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
    at, links = lists.flatten().to_numpy(), docs["links"].combine_chunks().flatten().to_numpy().astype(np.int64)
    out = docs.select(["doc_id", *COUNTS])
    for name, values in (("n_best", links * best[at]), ("count_sum", links * count[at])):
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, doc, values)
        out = out.append_column(name, pa.array(total))
    return out.append_column("groups_sha256", docs["groups_sha256"])


def align(docs: DataFrame, byte_level_json: str, sentencepiece_model: bytes, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """How a byte-level vocabulary (a) and a SentencePiece vocabulary with byte pieces (b) cut every text.

    A text is read with a space before it.  ``n_groups`` counts the groups
    between common cuts; every a token of a group is linked with every b token
    of it.  The count of a pair of ids is the number of documents that link it.
    ``n_best`` counts a text's links whose count is the highest of their a id,
    ties included; ``count_sum`` adds up the counts of all its links.
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that one of the tokenizers doesn't give
    back byte by byte, has no tokens: zeros and an empty digest.  Repeated rows
    count each; a null id is kept.  An empty table gives an empty result;
    further columns are ignored.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)."""
    spark = docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordAlignments(byte_level_json, sentencepiece_model)
        task, number, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(words_of(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_PER_BATCH:
                    yield from _batch(known, f"{task}-{number}", ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
                    if len(known) > REMEMBERED_WORDS:
                        known.forget()
        if ids:
            yield from _batch(known, f"{task}-{number}", ids, texts)

    folder = run_folder(spark, "token-alignment")
    docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(read, _COLUMNS).write.parquet(folder)
    found = spark.read.schema(_COLUMNS).parquet(folder)

    asked = found.where("pair IS NOT NULL").select("batch", F.posexplode(F.arrays_zip("pair", "docs")).alias("place", "_p")).select(
        "batch", "place", "_p.pair", "_p.docs")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    a_token = F.shiftright("pair", B_BITS)
    # At most one row for each id of the vocabulary.
    highest = counts.groupBy(a_token.alias("a")).agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), a_token == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(judged, "pair").select(F.col("batch").alias("asked_by"), "place", "count", "best")
    return found.where("pair IS NULL").groupBy("batch").cogroup(answers.groupBy("asked_by")).applyInArrow(
        _totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
