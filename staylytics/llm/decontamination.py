"""Finding benchmark items, copied or slightly edited, inside documents.

An item is looked for in item-sized windows at every word of a document.  The
CGK embedding walks over a window and, steered by shared random bits, repeats
or advances at each step: windows a few edits apart fall into step again, so
edit distance becomes Hamming distance between the walks.  Bit-sampling LSH
then compares a few sampled steps at a time, with as many repetitions as the
target recall asks for, and every hit is verified by its exact edit distance.

The more edits, the further two walks drift apart, so a long item is looked for
in pieces.  At least one of them has no more than its share of the edits; from
there the rest of the item is compared in both directions.

Before the walk, windows are dropped that hold too many words no item of that
size has: each such word costs an edit, so they can't be within reach.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 0.2
MIN_WORDS = 8
TARGET_RECALL = 0.95
STEPS_PER_HASH = 3
AGREEMENT = 0.4
HASHES_PER_WALK = 6
#: Longest piece; a walk over it takes no more steps than there are random bits.
PIECE_WORDS = 60
#: Long items compared at once.
COMPARED = 256
ITEMS_PER_BLOCK = 20_000
CACHED_WORDS = 300_000
#: Texts searched at once.
TEXTS = 500
LEAKS = "array<struct<item_id: long, start_word: int, edits: int, item_words: int>>"

_NOT_WORD = re.compile(r"[\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation; null is empty."""
    return [w for raw in (text or "").lower().split() if (w := _NOT_WORD.sub("", raw))]


class _WordNumbers(dict):
    """Number of a raw word: 0 if no item has it, -1 if it is punctuation only."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, raw: str) -> int:
        word = raw if raw.isalnum() else _NOT_WORD.sub("", raw)
        number = self.vocabulary.get(word, 0) if word else -1
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[raw] = number
        return number


def edits_within(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the least word edits that turn the item into some beginning of the window, and the longest such beginning.

    Items are padded beyond their length; windows with a number no item has."""
    across = np.arange(windows.shape[1] + 1)
    row = np.tile(across, (len(items), 1))
    least, reach = np.zeros((2, len(items)), np.int64)
    for i in range(int(lengths.max(initial=0))):
        new = np.full_like(row, i + 1)
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != items[:, i : i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - across, axis=1) + across
        done = lengths == i + 1
        least[done] = row[done].min(axis=1)
        reach[done] = across[-1] - row[done, ::-1].argmin(axis=1)
    return least, reach


def _padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    table = np.full((len(parts), int(sizes.max())), -1)
    for row, part in zip(table, parts):
        row[: len(part)] = part
    return table, sizes


class LeakIndex:
    """The pieces of one block's items, by size class, with their LSH keys."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS, recall: float = TARGET_RECALL):
        self.max_edits = max_edits
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = words_of(text)
            if len(words) >= MIN_WORDS:
                numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                self.items.append((item_id, np.array(numbers, np.int32)))
        #: Item, place in it and words of every piece.
        self.pieces: list[tuple[int, int, np.ndarray]] = []
        for i, (_, words) in enumerate(self.items):
            at = 0
            for piece in np.array_split(words, math.ceil(len(words) / PIECE_WORDS)):
                self.pieces.append((i, at, piece))
                at += len(piece)
        hashes = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**STEPS_PER_HASH))
        self.walks = math.ceil(hashes / HASHES_PER_WALK)
        rng = np.random.default_rng(7)
        self.bits = rng.integers(0, 1 << 62, (self.walks, 2, len(self.vocabulary) + 1), dtype=np.int64)
        self.classes = []
        by_size = sorted(range(len(self.pieces)), key=lambda i: len(self.pieces[i][2]))
        while by_size:
            shortest = len(self.pieces[by_size[0]][2])
            members = [i for i in by_size if len(self.pieces[i][2]) <= shortest * 1.25]
            by_size = by_size[len(members) :]
            self.classes.append(self._size_class(members, shortest, rng))

    def _size_class(self, members: list[int], shortest: int, rng: np.random.Generator) -> tuple:
        known = np.zeros(len(self.vocabulary) + 1, np.int64)
        for i in members:
            known[self.pieces[i][2]] = 1
        steps = 2 * shortest - 2
        picks = np.array([[np.sort(rng.choice(steps, STEPS_PER_HASH, replace=False)) for _ in range(HASHES_PER_WALK)]
                          for _ in range(self.walks)])
        longest = max(len(self.pieces[i][2]) for i in members)
        size = (shortest, longest, int(self.max_edits * longest), known, picks)
        tables: list[dict[int, list[int]]] = []
        closed = np.concatenate([np.append(self.pieces[i][2], np.int32(0)) for i in members])
        ends = np.cumsum([len(self.pieces[i][2]) + 1 for i in members]) - 1
        keys = self._keys(closed, np.append(0, ends[:-1] + 1), ends, picks)
        for h in range(self.walks * HASHES_PER_WALK):
            table = defaultdict(list)
            for i, key in zip(members, keys[h].tolist()):
                table[key].append(i)
            tables.append(dict(table))
        return *size, tables, [np.array(sorted(t), np.int64) for t in tables]

    def _keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> np.ndarray:
        """One LSH key per hash (rows) and start (columns) from the walks over texts that end at ``ends``."""
        keys = np.zeros((self.walks * HASHES_PER_WALK, len(starts)), np.int64)
        for walk in range(self.walks):
            at = starts.copy()
            for step in range(int(picks[walk].max()) + 1):
                word = words[at]
                for h in np.flatnonzero((picks[walk] == step).any(axis=1)).tolist():
                    row = keys[walk * HASHES_PER_WALK + h]
                    row *= 1_000_003
                    row += word
                at += (self.bits[walk, step // 60, word] >> (step % 60)) & 1
                np.minimum(at, ends, out=at)
        return keys

    def _whole_items(self, parts: list[tuple[int, int, int, int]], words: np.ndarray, begins: np.ndarray,
                     ends: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """((text, item), (edits, start)) of the items within reach, given (text, item, words before the piece, place of the piece)."""
        text, item, before, at = np.array(parts, np.int64).T
        whole = [self.items[i][1] for i in item.tolist()]
        most = (self.max_edits * np.array([len(w) for w in whole])).astype(int)
        rest, rest_sizes = _padded([w[b:] for w, b in zip(whole, before.tolist())])
        opening, opening_sizes = _padded([w[:b][::-1] for w, b in zip(whole, before.tolist())])
        places = at[:, None] + np.arange(rest.shape[1] + most.max())
        last = ends[text][:, None]
        after, _ = edits_within(rest, rest_sizes, np.where(places < last, words[np.minimum(places, last)], 0))
        places = at[:, None] - 1 - np.arange(opening.shape[1] + most.max())
        ahead, reach = edits_within(opening, opening_sizes, np.where(places >= begins[text][:, None], words[np.maximum(places, 0)], 0))
        # Words replaced at the very beginning of a text have no place before it.
        start = np.maximum(at - reach, begins[text])
        for k in np.flatnonzero(after + ahead <= most).tolist():
            yield (int(text[k]), int(item[k])), (int(after[k] + ahead[k]), int(start[k]))

    def search(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, int, int]]]:
        """Per text, (item_id, start word, edits, item words) of every item found, at its best place.

        The texts lie one after another, each closed by a word no item has."""
        words = np.concatenate([x for t in texts for x in (t, np.zeros(1, np.int32))])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        begins = ends - [len(t) for t in texts]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for shortest, _, edits, known, picks, tables, sorted_keys in self.classes:
            inside = np.concatenate([[0], np.cumsum(known[words]), np.zeros(shortest, np.int64)])
            inside[len(words) + 1 :] = inside[len(words)]
            starts = np.flatnonzero(inside[shortest : shortest + len(words)] - inside[: len(words)] >= shortest - edits)
            if not len(starts):
                continue
            text = np.searchsorted(ends, starts)
            keys = self._keys(words, starts, ends[text], picks)
            tried = set()
            for h, (table, there) in enumerate(zip(tables, sorted_keys)):
                spot = np.minimum(np.searchsorted(there, keys[h]), len(there) - 1)
                for j in np.flatnonzero(there[spot] == keys[h]).tolist():
                    tried.update((i, j) for i in table[int(keys[h, j])])
            if not tried:
                continue
            piece, at = np.array(sorted(tried), np.int64).T
            padded, sizes = _padded([self.pieces[i][2] for i in piece.tolist()])
            places = starts[at][:, None] + np.arange(padded.shape[1] + edits)
            last = ends[text[at]][:, None]
            found, _ = edits_within(padded, sizes, np.where(places < last, words[np.minimum(places, last)], 0))
            parts = []
            for k in np.flatnonzero(found <= (self.max_edits * sizes).astype(int)).tolist():
                i, before, part = self.pieces[piece[k]]
                place, hit = (int(text[at[k]]), i), (int(found[k]), int(starts[at[k]]))
                if len(part) < len(self.items[i][1]):
                    parts.append((*place, before, hit[1]))
                else:
                    best[place] = min(best.get(place, hit), hit)
            for k in range(0, len(parts), COMPARED):
                for place, hit in self._whole_items(parts[k : k + COMPARED], words, begins, ends):
                    best[place] = min(best.get(place, hit), hit)
        result: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for (t, i), (found, start) in sorted(best.items()):
            result[t].append((self.items[i][0], start - int(begins[t]), found, len(self.items[i][1])))
        return result


def leaks_in(text: Column, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
             max_edits: float = MAX_EDITS, recall: float = TARGET_RECALL) -> Column:
    """Array of the benchmark items found in a text column.

    An item counts as found when at most ``max_edits`` of its words are
    inserted, deleted or replaced.  Items under ``MIN_WORDS`` words are no
    evidence of a copy and are never found, nor are null ones; equal items are
    each reported.  A null or empty text has no leaks.  The items are shipped to
    the tasks in blocks of ``ITEMS_PER_BLOCK``, each compared with all rows."""
    rows = iter((r[0], r[1]) for r in items.select(id_column, text_column).where(
        F.col(text_column).isNotNull()).toLocalIterator())
    found = []
    while block := list(islice(rows, ITEMS_PER_BLOCK)):
        found.append(_search(text, block, max_edits, recall))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def _search(text: Column, block: list[tuple[int, str]], max_edits: float, recall: float) -> Column:
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = LeakIndex(block, max_edits, recall)
        numbers = _WordNumbers(index.vocabulary)
        for batch in batches:
            found = []
            for at in range(0, len(batch), TEXTS):
                texts = [np.array([numbers[w] for w in (t or "").lower().split()], np.int32) for t in batch[at : at + TEXTS]]
                found += index.search([t[t >= 0] for t in texts])
            yield pd.Series([[dict(zip(("item_id", "start_word", "edits", "item_words"), h)) for h in hits] for hits in found])

    return search(text)
