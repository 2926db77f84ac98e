"""Removing repeated passages: prefix-free parsing of the corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
earlier in the corpus.  Sorting all suffixes would show every such string, but
in repetitive text most of that work repeats too.  So documents are parsed into
phrases at triggers of a rolling hash: the trigger of a string is its smallest
hashed gram, and the strings in a row that share a trigger form a phrase.  Equal
strings have equal triggers, whatever surrounds them.

Phrases with a trigger of their own hold no repeated string and are done.  A
phrase that occurred before repeats whole.  What remains is the dictionary of
phrases that share a trigger but differ: a suffix array, sorted byte by byte to a
depth of ``LENGTH``, brings equal strings together, and their order in the parse
tells which comes first.

A short common line gives its trigger to ever new phrases.  The strings of such a
crowded trigger are dealt out in bands by the bytes that all strings of a band
share, which reach beyond the line, so they don't meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root

LENGTH = 100
GRAM = 32
#: Bytes parsed at once; places within them fit in the low bits of a sort key.
SEGMENT = 1 << 23
#: A trigger with more different phrases in a batch of texts is crowded.
CROWD = 16
#: Strings of a band; all of them share ``LENGTH - BAND + 1`` bytes.
BAND = 8
#: Comes before all ids.
NO_ID = -(1 << 63)
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.int64(0x1E3779B97F4A7C15)
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every ``size`` bytes in a row, put together from lengths that are powers of two."""
    part, part_size, factor = _BYTES[data], 1, _BASE
    whole, whole_size = None, 0
    while True:
        if size & part_size:
            if whole is None:
                whole, whole_size = part, part_size
            else:
                count = len(data) - whole_size - part_size + 1
                whole = whole[:count] * np.uint64(factor) + part[whole_size : whole_size + count]
                whole_size += part_size
        if part_size * 2 > size:
            break
        part = part[:-part_size] * np.uint64(factor) + part[part_size:]
        part_size, factor = part_size * 2, factor * factor % (1 << 64)
    whole = (whole ^ (whole >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(29))


def parse(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of a text: trigger, hash of the phrase, first string's start and number of strings."""
    for at in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
        data = text[at : at + SEGMENT + LENGTH - 1]
        hashes = gram_hashes(np.frombuffer(data, np.uint8), GRAM)
        lowest = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        grams, covered = LENGTH - GRAM + 1, 1
        while covered < grams:
            step = min(covered, grams - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        trigger = (lowest & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
        counts = np.diff(np.append(starts, len(trigger)))
        # A short line in ever new surroundings gives one trigger to very many phrases.
        digest = xxhash.xxh3_64_intdigest
        phrases = [digest(data[a : a + n + LENGTH - 1]) for a, n in zip(starts.tolist(), counts.tolist())]
        yield hashes[trigger[starts]].view(np.int64), np.array(phrases, np.uint64).view(np.int64), starts + at, counts


def _not_first(trigger: np.ndarray, phrase: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the phrase also stands at an earlier place among these."""
    order = np.lexsort((start, doc_id, phrase, trigger))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(trigger[order]) != 0) | (np.diff(phrase[order]) != 0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
    return later


def _crowded(trigger: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of triggers that have more than ``CROWD`` different ones here, and the first phrase of each trigger."""
    _, first, which, counts = np.unique(trigger[~known], return_index=True, return_inverse=True, return_counts=True)
    crowded, leading = np.zeros((2, len(trigger)), bool)
    new = np.flatnonzero(~known)
    crowded[new] = counts[which] > CROWD
    leading[new[first]] = True
    return crowded, leading


def _phrases(docs: DataFrame) -> DataFrame:
    """The phrases of all texts.

    Phrases that repeat within a batch of texts are marked ``known``.  They need
    no comparison, so they travel under a key of their document instead of the
    trigger: a passage in a third of all documents sends one row per batch to
    the task of its trigger.  So do the phrases of a crowded trigger, of which
    one per batch tells the others that it is crowded."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [(doc_id, *p) for doc_id, text in zip(frame["doc_id"], frame["text"]) for p in parse(text.encode("utf-8", "replace"))]
            if parts:
                trigger, phrase, start, strings = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
                doc_id = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
                known = _not_first(trigger, phrase, doc_id, start)
                crowded, leading = _crowded(trigger, known)
                trigger = np.where(known | crowded & ~leading, doc_id * _SPREAD, trigger)
                yield pd.DataFrame({"trigger": trigger, "phrase": np.where(known, 0, phrase), "doc_id": doc_id, "start": start,
                                    "strings": strings, "known": known, "crowded": crowded})

    return docs.mapInPandas(cut, "trigger long, phrase long, doc_id long, start long, strings int, known boolean, crowded boolean")


def _bands(phrase: bytes) -> Iterator[tuple[int, int, int]]:
    """Bands of a phrase's strings: key, first string and number of strings.

    A string's band depends on where its trigger stands in it, so equal strings
    of any phrases have equal keys."""
    hashes = gram_hashes(np.frombuffer(phrase[:LENGTH], np.uint8), GRAM) & ~_PLACE
    trigger, strings = int(hashes.argmin()), len(phrase) - LENGTH + 1
    first = 0
    while first < strings:
        band = (trigger - first) // BAND
        shared = trigger - band * BAND  # where the last string of a whole band starts
        end = min(strings, shared + 1)
        yield xxhash.xxh3_64_intdigest(phrase[shared : shared + LENGTH - BAND + 1], band) - (1 << 63), first, end - first
        first = end


def _dictionary(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phrases to compare, with their bytes; of crowded triggers in bands.

    Of equal bands in a batch the first alone is compared; the others have no text."""
    for frame in frames:
        rows, earliest = [], {}
        for doc_id, text, phrases in zip(frame["doc_id"], frame["text"], frame["phrases"]):
            data = text.encode("utf-8", "replace")
            for p in phrases:
                start, phrase = p["start"], data[p["start"] : p["start"] + p["strings"] + LENGTH - 1]
                if len(phrase) < p["strings"] + LENGTH - 1:
                    continue  # of another text with this id
                if not p["crowded"]:
                    rows.append((p["trigger"], doc_id, start, p["strings"], phrase))
                    continue
                for key, first, strings in _bands(phrase):
                    band = phrase[first : first + strings + LENGTH - 1]
                    rows.append((key, doc_id, start + first, strings, band))
                    earliest[key, band] = min(earliest.get((key, band), (doc_id, start + first)), (doc_id, start + first))
        for i, (key, doc_id, start, strings, band) in enumerate(rows):
            if earliest.get((key, band), (doc_id, start)) != (doc_id, start):
                rows[i] = (int(np.int64(doc_id) * _SPREAD), doc_id, start, strings, b"")
        yield pd.DataFrame(rows, columns=["key", "doc_id", "start", "strings", "text"])


def suffix_array(texts: list[bytes], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``strings`` suffixes of each text, cut to ``LENGTH`` bytes, and their order; equal ones keep theirs."""
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)[np.repeat(begins, strings) + within]
    suffixes = suffixes.view(f"S{LENGTH}").ravel()
    return suffixes, np.argsort(suffixes, kind="stable")


def _repeated_suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of the dictionary that an earlier place has too; rows come by key, then in corpus order."""
    open_key, seen = None, np.zeros(0, f"S{LENGTH}")
    for frame in frames:
        told = frame["text"].str.len() == 0
        if told.any():
            yield frame.loc[told, ["doc_id", "start", "strings"]]
            frame = frame[~told]
        if frame.empty:
            continue
        strings = frame["strings"].to_numpy(np.int64)
        row = np.repeat(np.arange(len(frame)), strings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        key, doc_id, start = (frame[c].to_numpy(np.int64)[row] for c in ("key", "doc_id", "start"))
        start = start + within
        suffix, order = suffix_array(frame["text"].tolist(), strings)
        new = np.concatenate(([True], suffix[order][1:] != suffix[order][:-1]))
        # Keys come one after the other, so the first of equal strings in the frame is the first in the parse.
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        repeated = np.zeros(len(row), bool)
        repeated[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
        if open_key is not None and key[0] == open_key:
            at_key = np.flatnonzero(key == open_key)
            repeated[at_key] |= np.isin(suffix[at_key], seen)
        last = int(key[-1])
        here = np.unique(suffix[key == last])
        seen = np.union1d(seen, here) if last == open_key else here
        open_key = last
        run = np.flatnonzero(repeated & ~(np.roll(repeated, 1) & (within > 0)))
        if len(run):
            lengths = np.add.reduceat(repeated.astype(np.int64), run)
            yield pd.DataFrame({"doc_id": doc_id[run], "start": start[run], "strings": lengths})


def spans_of(runs: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Bytes covered by runs of repeated strings (start, number of strings), as separate spans."""
    spans: list[tuple[int, int]] = []
    for start, strings in sorted(runs):
        end = min(size, start + strings - 1 + LENGTH)
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        elif start < end:
            spans.append((start, end))
    return spans


def _kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, runs in zip(frame["text"], frame["runs"]):
            data = text.encode("utf-8", "replace")
            spans = spans_of([(r["start"], r["strings"]) for r in runs] if runs is not None else [], len(data))
            edges = [0, *(e for s in spans for e in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        doc_id = frame["doc_id"].astype("Int64").mask(frame["doc_id"] == NO_ID)
        yield pd.concat([doc_id.reset_index(drop=True), result], axis=1)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Every document without the strings that start earlier: in a document with a smaller id, or before in the same.

    Texts are read as UTF-8 bytes; a null text is empty.  A text shorter than
    ``LENGTH`` bytes loses nothing.  A null id comes before all others.  Rows
    that repeat an id with the same text keep the same bytes; with other texts,
    what is removed at a place is removed there in all of them.  An empty table
    gives an empty result; further columns are ignored.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256) and, if asked for,
    the remaining bytes as ``kept``."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # One exchange by trigger serves both questions; rows of equal place are copies of one row.
    judged = _phrases(texts).repartition("trigger").selectExpr(
        "*", "known OR rank() OVER (PARTITION BY trigger, phrase ORDER BY doc_id, start) > 1 AS again",
        "min(phrase) OVER (PARTITION BY trigger) != max(phrase) OVER (PARTITION BY trigger) AS shared",
        "bool_or(crowded) OVER (PARTITION BY trigger) AS in_bands",
    ).where("again OR shared OR in_bands").drop("phrase", "known", "crowded").checkpoint()
    whole = judged.where("again").select("doc_id", "start", F.col("strings").cast("long").alias("strings"))

    open_phrases = judged.where("NOT again").groupBy("doc_id").agg(
        F.collect_set(F.struct("trigger", "start", "strings", F.col("in_bands").alias("crowded"))).alias("phrases"))

    entries = texts.join(open_phrases, "doc_id").mapInPandas(
        _dictionary, "key long, doc_id long, start long, strings int, text binary")
    partly = entries.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInPandas(
        _repeated_suffixes, "doc_id long, start long, strings long")
    runs = whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    # Both joins read the texts from one exchange by id.
    kept = texts.join(runs, "doc_id", "left")
    shape = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    if with_text:
        return kept.mapInPandas(_kept, shape)

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (frame.drop(columns="kept") for frame in _kept(frames))

    return kept.mapInPandas(digests, shape.removesuffix(", kept binary"))
