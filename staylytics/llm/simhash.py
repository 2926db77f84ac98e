"""SimHash near-duplicate detection by tiled exact comparison.

Every document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are laid out in tiles; the tile of a fingerprint is the population
count of each of its four 16-bit quarters.  Two fingerprints within ``radius``
bits have quarter counts whose differences sum to ``radius`` at most, so all
other tile pairs are skipped, and the pairs that remain are compared whole with
numpy exclusive-or and bit counts.  No link is missed and no bucket is capped.

Fuller tiles are split into parts of about ``TILE_ROWS`` fingerprints, compared
two at a time, and a full tile's parts are dealt to tasks in slices.  From each tile pair only a spanning
forest of its links leaves the task: thousands of mutually near copies give one
row each instead of all their pairs, and the components stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.operators.components import connected_components
from staylytics.workspace import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
TILE_ROWS = 2048
#: Parts of a tile that one task compares with their neighbours.
SLICE_PARTS = 4
QUARTER_BASE = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash: a bit is set when it is set in over half the shingle hashes.

    Words are runs without ASCII white space, A-Z lower-cased.  Fewer words than
    a shingle form one shingle; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, print): the fingerprint of every row as a signed long."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, shingle_words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "text_hash": frame["text_hash"], "print": prints.view(np.int64)})

    slim = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    return slim.mapInPandas(batches, "doc_id long, text_hash long, print long")


def _quarters(value: Column) -> list[Column]:
    return [F.bit_count(F.shiftright(value, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def _steps(radius: int) -> list[int]:
    """Offsets between tile numbers that may be within ``radius``, each unordered pair once."""
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    return sorted(n for d in near if (n := sum(x * QUARTER_BASE**i for i, x in enumerate(d))) >= 0)


def _forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smaller linked node) that connect what the pairs within ``radius`` connect."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    left, right = np.nonzero(near)
    nodes, index = np.unique(np.concatenate([a[left], b[right]]), return_inverse=True)
    left, right = index[: len(left)], index[len(left) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def linked_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): links that connect all distinct ``print`` values within ``radius`` bits of each other."""
    distinct = prints.select("print").distinct()
    tile = sum((q * F.lit(QUARTER_BASE**i) for i, q in enumerate(_quarters(F.col("print")))), F.lit(0))
    placed = distinct.select("print", tile.cast("int").alias("tile")).checkpoint()
    # 17**4 tiles at most, whatever the number of fingerprints.
    parts = placed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    tiles = (
        placed.join(F.broadcast(parts), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("print"), "parts").alias("part"))
        .agg(F.collect_list("print").alias("prints"))
        .checkpoint()
    )
    steps = F.array(*[F.lit(s) for s in _steps(radius)])
    slices = F.broadcast(parts.select("tile", F.explode(F.sequence(F.lit(0), F.floor((F.col("parts") - 1) / SLICE_PARTS))).alias("slice")))
    first = tiles.select(
        F.col("tile").alias("tile_a"), F.col("part").alias("part_a"), F.col("prints").alias("prints_a"),
        F.explode(steps).alias("step"),
    ).withColumn("tile", F.col("tile_a") + F.col("step")).join(slices, "tile")
    second = tiles.withColumn("slice", F.floor(F.col("part") / SLICE_PARTS))
    # Little data but much work: a fixed number keeps adaptive execution from merging the tasks.
    session = prints.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    pairs = first.repartition(tasks, "tile", "slice").join(second.repartition(tasks, "tile", "slice"), ["tile", "slice"]).where(
        (F.col("step") > 0) | (F.col("part_a") <= F.col("part")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                _forest(np.asarray(a, np.int64), np.asarray(b, np.int64), radius)
                for a, b in zip(frame["prints_a"], frame["prints"])
            ]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})

    return pairs.select("prints_a", "prints").mapInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, text_hash, print, first): every row with the row that names its group, its smallest id."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    joined = connected_components(linked_fingerprints(prints, max_distance), "a", "b")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    members = prints.groupBy("print").agg(F.min(row).alias("smallest"))
    placed = members.join(joined.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "smallest", F.coalesce("component", "print").alias("component")
    ).checkpoint()
    names = placed.groupBy("component").agg(F.min("smallest").alias("first"))
    return prints.join(placed.join(names, "component").select("print", "first").checkpoint(), "print")


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document with its fingerprint and its group of near copies.

    Documents are linked when their fingerprints differ in ``max_distance`` bits
    or fewer; a group is everything reachable over links and is named by its
    smallest id.  Null and empty texts have fingerprint zero and are linked like
    any other.  Repeated rows are reported each; rows without an id are grouped
    too, but never name a group that has an id.  An empty table gives an empty
    result; further columns of the input are ignored.

    Returns (doc_id, fingerprint as 16 hex digits, component_id)."""
    return _grouped(docs, id_column, text_column, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One document of each group of near copies, with all its columns: that with the smallest id.

    Groups are those of ``near_copy_groups``.  Documents are told apart by id and
    text, so rows that share an id or have none are dropped like others; only
    rows equal in both stay together."""
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    others = rows.where(~is_first).select(F.col("doc_id").alias("_other"), F.col("text_hash").alias("_other_text"))
    same = docs[id_column].cast("long").eqNullSafe(others["_other"]) & (F.xxhash64(docs[text_column]) == others["_other_text"])
    return docs.join(others, same, "left_anti")
