"""Packing tokenised documents into training sequences by minimum bin slack.

A document is cut into full windows and one remainder.  Which remainders share
a window depends on their lengths alone, so the packing is planned on the
histogram of lengths, which has no more entries than a window has tokens.  For
each window, a subset-sum over bit sets finds the multiset of remaining lengths
that fills it closest to capacity; the multiset is used as often as the counts
allow.  The plan is a short table, and every piece finds its place by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.numbering import numbered
from staylytics.workspace import checkpoint_root

CAPACITY = 2048
END_ID = 1
CACHED_WORDS = 400_000

#: Split pattern of the byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies print a byte as its own Latin-1 letter, or, if that is no visible one, as the next from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenBytes(dict):
    """Token ids as little-endian unsigned 32-bit integers, kept for every word seen after a space."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        parsed = json.loads(tokenizer_json)
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def _ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(f" {word}")
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The vocabulary keeps a space with the word after it, so texts fall apart at single spaces."""
        if "  " in text or text.endswith(" "):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join([self[word] for word in words])


def cut_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
               capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): full windows of each document and its remainder."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenBytes(tokenizer_json)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None), frame["text"]):
                ids = tokens.encode(text or "") + end
                count = len(ids) // 4
                for start in range(0, count, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), count))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return slim.mapInPandas(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the largest one among them, whose sum comes closest to capacity."""
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    chosen = {lengths[0]: 1}
    room = capacity - lengths[0]
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        copies, block = min(counts[length] - (length == lengths[0]), room // length), 1
        while copies > 0 and not sums >> room & 1:
            block = min(block, copies)
            steps.append((length, block, sums))
            sums |= sums << (length * block) & mask
            copies -= block
            block *= 2
        if sums >> room & 1:
            break
    filled = sums.bit_length() - 1
    for length, block, before in reversed(steps):
        if not before >> filled & 1:
            filled -= length * block
            chosen[length] = chosen.get(length, 0) + block
    return chosen


@dataclass
class Plan:
    """Places by (length, rank): entry i serves the ranks of its length from ``first_rank[i]`` on."""

    length: np.ndarray
    first_rank: np.ndarray
    uses: np.ndarray
    offset: np.ndarray
    sequence: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        scale = int(self.first_rank.max(initial=0) + rank.max(initial=0)) + 1
        i = np.searchsorted(self.length * scale + self.first_rank, length * scale + rank, side="right") - 1
        turn, copy = np.divmod(rank - self.first_rank[i], self.uses[i])
        return self.sequence[i] + turn, self.offset[i] + copy * length


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Fill windows from a histogram of piece lengths until no piece is left."""
    left, taken, entries, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(left.values()):
        chosen = fullest(left, capacity)
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for length, uses in sorted(chosen.items(), reverse=True):
            entries.append((length, taken[length], uses, offset, sequence))
            offset += length * uses
            taken[length] += uses * times
            left[length] -= uses * times
        sequence += times
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 5).T)


def pack(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids followed by the end id, so a null or empty text
    is one token.  Repeated rows are packed each; a null id is kept.  An empty
    table gives an empty result; further columns are ignored.

    Returns one row per piece: (doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset)."""
    checkpoint_root(docs.sparkSession)
    pieces = cut_pieces(docs, tokenizer_json, id_column, text_column, capacity).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_windows(counts, capacity)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = plan.place(frame["length"].to_numpy(), frame["rank"].to_numpy())
            yield frame.drop(columns="rank").assign(doc_id=frame["doc_id"].astype("Int64"), sequence_id=sequence, offset=offset)

    ranked = numbered(pieces, ["length"], ["doc_id", "start"], "rank").select(*pieces.columns, "rank")
    return ranked.mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
