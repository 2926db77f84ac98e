"""Sharding by histogram sort: shards of near-equal bytes from exact counts.

Documents are ordered by a 128-bit key, the hash of their text followed by
their id.  The splitters between shards are found by counting: each round sums
the exact bytes below a few candidate keys per splitter, in one aggregation
whose result is as small as the list of candidates, and narrows every
splitter's interval to the two candidates around its target.  When all
splitters are within tolerance, whole documents move to their shard in one
exchange.

The id in the key lets a splitter cut through a group of equal texts, so copies
stay together except where a shard boundary falls among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.numbering import numbered
from staylytics.workspace import checkpoint_root

PROBES = 15
TOLERANCE = 0.001
_HALF, _FULL = 1 << 63, 1 << 64


def _literal(key: int) -> Column:
    high, low = divmod(key, _FULL)
    return F.struct(F.lit(high - _HALF).cast("long").alias("high"), F.lit(low - _HALF).cast("long").alias("low"))


def _bucket(probes: list[int]) -> Column:
    """How many of the ascending probes are at or below the row's key."""
    key = F.struct("high", "low")
    return F.size(F.filter(F.array(*[_literal(p) for p in probes]), lambda p: p <= key)) if probes else F.lit(0)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that start shards 1, 2, ... of a table (high, low, size) with near-equal bytes.

    A splitter is final when the bytes below it miss their target by at most
    ``tolerance`` of a shard, or when one row alone spans the target."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    # Per splitter: the interval's ends as (key, bytes below it), and the rows between them.
    spans = [((0, 0), (_FULL * _FULL, total), None) for _ in targets]

    def settled(span, target) -> bool:
        (low, below), (high, above), rows = span
        miss = min(abs(below - target), abs(above - target))
        return miss <= tolerance * total / shards or rows is not None and rows <= 1 or high - low <= 1

    while open_spans := [s for s, t in zip(spans, targets) if not settled(s, t)]:
        probes = sorted({
            low + (high - low) * i // (PROBES + 1)
            for (low, _), (high, _), _ in open_spans for i in range(1, PROBES + 1)
        } | {end[0] for s in open_spans for end in s[:2] if 0 < end[0] < _FULL * _FULL})
        counted = keyed.groupBy(_bucket(probes).alias("bucket")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        found = {r["bucket"]: (r["bytes"], r["rows"]) for r in counted.collect()}
        marks, below, edges = [(0, 0)], 0, []
        for i, probe in enumerate([*probes, _FULL * _FULL]):
            size, rows = found.get(i, (0, 0))
            edges.append((marks[-1], (probe, below + size), rows))
            below += size
            marks.append((probe, below))
        spans = [
            s if settled(s, t) else next(e for e in edges if e[1][1] >= t)
            for s, t in zip(spans, targets)
        ]
    return [low[0] if t - low[1] <= high[1] - t else high[0] for (low, high, _), t in zip(spans, targets)]


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Deal all documents, with their texts, into shards of near-equal bytes.

    A document's size is the UTF-8 bytes of its text plus one; a null text has
    none.  Repeated rows with one id and text cannot be told apart and share a
    shard; a null id sorts first.  An empty table gives an empty result, and a
    table with fewer rows than shards leaves shards empty.

    Returns the whole rows with (size, shard, slot), which replace columns of
    these names; slots count from 0 in each shard without gaps."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = [
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.xxhash64(text).alias("high"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(-_HALF)).alias("low"),
    ]
    keyed = docs.select(*key).checkpoint()
    shard = _bucket(find_splitters(keyed, shards, tolerance)).cast("int")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]).alias("doc"), *key)
    return numbered(
        whole.withColumn("shard", shard), ["shard"], ["high", "low"], "slot", counted=keyed.withColumn("shard", shard),
    ).select("doc.*", "size", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 8, **options) -> DataFrame:
    """Write all documents to ``folder``, each shard as a Parquet folder ``shard=N`` of its own, and read them back.

    Takes the options of ``shard_by_bytes`` and returns its columns."""
    dealt = shard_by_bytes(docs, shards, **options)
    dealt.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(dealt.schema).parquet(folder).select(*dealt.columns)
