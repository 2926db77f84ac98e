"""Merkle manifest of a dataset: one digest per row, per group and for the whole.

The leaves of a group ascend by row id, yet no leaf is ever sorted.  The ids of
each group are merged into a compressed bitmap, 64 ids a word, where only words
that hold an id exist.  A directory of popcounts tells how many ids lie before
each word, so a row finds its position among the leaves by one rank query.
From there on, positions are keys: digests are placed in the slots of arrays by
position, and each round reduces two levels of a tree with sixteen children a
node.  The subroots of the groups are reduced to the root in the same way.

A row's proof is the list of its siblings on the way up.  With it, anyone can
fold a row's digest into the root again and see whether the row has changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root

FANOUT = 16
BLOCK = FANOUT * FANOUT
DIRECTORY_BITS = 16


def digest(*texts: Column) -> Column:
    """SHA-256, in lower-case hex, of the texts one after another."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns' values, each as its byte count, a colon and the value; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _same(columns: list[str], left: str = "l", right: str = "r") -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _with_words(rows: DataFrame, id_column: str, lowest: int | None) -> DataFrame:
    """Add the bitmap word of a row's id, and the id's bit in it; null has word 0 to itself."""
    row_id = F.col(id_column).cast("long")
    word = F.shiftright(row_id, 6) - F.lit((lowest or 0) >> 6) + 1
    return rows.withColumns({"_word": F.coalesce(word, F.lit(0).cast("long")),
                             "_bit": F.coalesce(row_id.bitwiseAND(F.lit(63)), F.lit(0)).cast("int")})


def _bitmaps(rows: DataFrame, group: str, id_column: str) -> tuple[DataFrame, int | None]:
    """(group, _word, _bits, _before, _leaves): the ids of each group, and how many lie before a word.

    The directory has a level for every 16 bits of the range of ids, so no
    task ever adds up more than 65,536 counts, however many ids a group has."""
    lowest, highest = rows.agg(F.min(F.col(id_column).cast("long")), F.max(F.col(id_column).cast("long"))).first()
    words = _with_words(rows.select(F.col(group).alias("_group"), id_column), id_column, lowest).groupBy("_group", "_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")).checkpoint()
    last_word = ((highest or 0) >> 6) - ((lowest or 0) >> 6) + 1
    levels, counts = [], words.select("_group", F.col("_word").alias("_at0"), F.bit_count("_bits").cast("long").alias("_ids"))
    for level in range(-(-last_word.bit_length() // DIRECTORY_BITS)):
        at, above = f"_at{level}", f"_at{level + 1}"
        counts = counts.withColumn(above, F.shiftright(at, DIRECTORY_BITS))
        siblings = Window.partitionBy("_group", above).orderBy(at)
        levels.append(counts.select("_group", at, above, (F.sum("_ids").over(siblings) - F.col("_ids")).alias("_before")))
        counts = counts.groupBy("_group", above).agg(F.sum("_ids").alias("_ids"))
    top = f"_at{len(levels)}"
    placed = counts.select("_group", top, F.lit(0).cast("long").alias("_before"), F.col("_ids").alias("_leaves"))
    for level, below in reversed(list(enumerate(levels))):
        placed = below.alias("l").join(placed.alias("r"), _same(["_group", f"_at{level + 1}"])).select(
            "l._group", f"l._at{level}", (F.col("l._before") + F.col("r._before")).alias("_before"), "r._leaves")
    directory = placed.withColumnRenamed("_at0", "_word")
    return words.alias("l").join(directory.alias("r"), _same(["_group", "_word"])).select(
        "l._group", "l._word", "l._bits", "r._before", "r._leaves"), lowest


def with_positions(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    """Add ``_at``, the position of a row's id among the distinct ids of its group, and ``_leaves``, their number."""
    bitmaps, lowest = _bitmaps(rows, group, id_column)
    lower = F.expr("bit_count(_bits & ~shiftleft(-1L, _bit))")
    keyed = _with_words(rows, id_column, lowest)
    same = F.col(f"l.{group}").eqNullSafe(F.col("r._group")) & (F.col("l._word") == F.col("r._word"))
    return keyed.alias("l").join(bitmaps.alias("r"), same).select(
        *[f"l.{c}" for c in rows.columns], (F.col("_before") + lower).alias("_at"), "_leaves")


def _runs(digests: Column) -> Column:
    """The digests of the next level: every sixteen consecutive ones, joined."""
    starts = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(digests, i * FANOUT + 1, FANOUT), ""), 256))


def _reduce(nodes: DataFrame) -> DataFrame:
    """Nodes (_group, _at, _leaves, _digest) to blocks of 256: their digests level by level, and the node above."""
    slots = F.array_sort(F.collect_list(F.struct("_at", "_digest")))
    blocks = nodes.groupBy("_group", F.floor(F.col("_at") / BLOCK).alias("_block")).agg(
        slots["_digest"].alias("_nodes"), F.first("_leaves").alias("_leaves"))
    lower = blocks.withColumn("_upper", F.when(F.col("_leaves") > FANOUT, _runs(F.col("_nodes"))))
    top = F.coalesce("_upper", "_nodes")
    above = F.when(F.col("_leaves") > 1, F.sha2(F.array_join(top, ""), 256)).otherwise(top[0])
    levels = F.when(F.col("_leaves") > 1, F.array_compact(F.array("_nodes", "_upper"))).otherwise(F.array().cast("array<array<string>>"))
    return lower.select("_group", "_block", levels.alias("_levels"), above.alias("_digest"),
                        F.ceil(F.col("_leaves") / BLOCK).alias("_leaves"))


def _siblings(levels: Column, at: Column) -> Column:
    """The proof of the node at a position within its block: for each level, the run's other digests and the own slot."""
    place = at % BLOCK

    def step(level: Column, height: Column) -> Column:
        index = F.when(height == 0, place).otherwise(F.floor(place / FANOUT)).cast("int")
        slot = index % FANOUT
        run = F.slice(level, index - slot + 1, FANOUT)
        others = F.concat(F.slice(run, F.lit(1), slot), F.slice(run, slot + 2, F.lit(FANOUT)))
        return F.struct(others.alias("siblings"), slot.alias("slot"))

    return F.transform(levels, step)


def _reduce_all(nodes: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce every group to one digest; returns (_group, _digest) and the blocks of each round."""
    rounds = []
    while not rounds or most > 1:
        rounds.append(_reduce(nodes).checkpoint())
        nodes = rounds[-1].withColumnRenamed("_block", "_at").drop("_levels")
        most = -(-most // BLOCK)
    return nodes.select("_group", "_digest"), rounds


def _first_round(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(_group, _block, _levels, _proof, subroot): the lowest blocks with the proof of the node above each.

    ``tops`` holds the proof of every group's subroot."""
    *lower_rounds, last = rounds
    found = last.alias("l").join(tops.alias("r"), _same(["_group"])).select("l._group", "l._block", "l._levels", "r._proof", "r.subroot")
    for blocks in reversed(lower_rounds):
        above = found.withColumnsRenamed({"_block": "_up", "_levels": "_upper"})
        lower = blocks.withColumn("_up", F.floor(F.col("_block") / BLOCK))
        found = lower.alias("l").join(above.alias("r"), _same(["_group", "_up"])).select(
            "l._group", "l._block", "l._levels",
            F.concat(_siblings(F.col("r._upper"), F.col("l._block")), "r._proof").alias("_proof"), "r.subroot")
    return found


def _in_order(subroots: DataFrame) -> tuple[DataFrame, int]:
    """(_name, _group, _at, _leaves, _digest): subroots as the nodes of one group, by name, null first; and their number.

    Ranges of names are sorted apart, and each starts after the names of the ranges before it."""
    ranges = subroots.repartitionByRange("_group").withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = dict(sorted((r["_range"], r["count"]) for r in ranges.groupBy("_range").count().collect()))
    starts = F.array(*[F.lit(sum(n for r, n in counts.items() if r < part)).cast("long") for part in range(max(counts, default=0) + 1)])
    within = F.row_number().over(Window.partitionBy("_range").orderBy(F.col("_group").asc_nulls_first())) - 1
    total = sum(counts.values())
    return ranges.select(F.col("_group").alias("_name"), F.lit(0).alias("_group"), (starts[F.col("_range")] + within).alias("_at"),
                         F.lit(total).cast("long").alias("_leaves"), "_digest"), total


def with_proofs(rows: DataFrame, group: str = "source", id_column: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest in the column ``leaf``.

    ``proof`` lists, from the leaf up to the root, the other digests of each run
    and the slot between them.  Within a group, leaves ascend by id, a null id
    first; groups ascend by name in bytes, null first.  Every 16 consecutive
    nodes become one while a group has more than one; a lone leaf is its
    group's subroot, and a lone subroot is the root.

    Ids should be unique in their group.  An id that several rows share is one
    leaf, the smallest of their digests: equal rows all prove right, and a row
    that contradicts it does not.  An empty table gives an empty result.  Other
    columns pass through, but for names that begin with an underscore."""
    checkpoint_root(rows.sparkSession)
    placed = with_positions(rows, group, id_column).checkpoint()
    leaves = placed.groupBy(F.col(group).alias("_group"), "_at").agg(
        F.min(leaf).alias("_digest"), F.first("_leaves").alias("_leaves"))
    subroots, rounds = _reduce_all(leaves, placed.agg(F.max("_leaves")).first()[0] or 0)
    named, groups = _in_order(subroots)
    top, upper_rounds = _reduce_all(named.drop("_name"), groups)
    root = top.first()["_digest"] if groups else None

    nothing_above = F.array().cast("array<struct<siblings:array<string>,slot:int>>")
    upper = _first_round(upper_rounds, top.select("_group", nothing_above.alias("_proof"), F.lit(root).alias("subroot")))
    tops = named.withColumn("_block", F.floor(F.col("_at") / BLOCK)).alias("l").join(upper.alias("r"), _same(["_block"])).select(
        F.col("l._name").alias("_group"), F.concat(_siblings(F.col("r._levels"), F.col("l._at")), "r._proof").alias("_proof"),
        F.col("l._digest").alias("subroot"))
    blocks = _first_round(rounds, tops)

    in_block = placed.withColumn("_block", F.floor(F.col("_at") / BLOCK))
    same = F.col(f"l.{group}").eqNullSafe(F.col("r._group")) & (F.col("l._block") == F.col("r._block"))
    proof = F.concat(_siblings(F.col("r._levels"), F.col("l._at")), F.col("r._proof"))
    return in_block.alias("l").join(blocks.alias("r"), same).select(
        *[f"l.{c}" for c in rows.columns], "r.subroot", F.lit(root).alias("root"), proof.alias("proof"))


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf gives with the siblings of its proof."""

    def up(node: Column, step: Column) -> Column:
        run = F.concat(F.slice(step["siblings"], F.lit(1), step["slot"]), F.array(node),
                       F.slice(step["siblings"], step["slot"] + 1, F.lit(FANOUT)))
        return F.sha2(F.array_join(run, ""), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 over all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), ""), 256)
