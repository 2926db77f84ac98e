"""The manifest of rows against a tree built row by row."""

from __future__ import annotations

import hashlib
from itertools import groupby
from zlib import crc32

from pyspark.sql import functions as F

from staylytics.llm import manifest
from staylytics.llm.jobs import document_manifest

SCHEMA = "doc_id long, source string, leaf string, note string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for every leaf its siblings from the leaf up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    """(source, doc_id) -> subroot, root, digest of the proof; ids are unique in their source."""
    by_bytes = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0))
    groups = [(source, list(members)) for source, members in groupby(by_bytes, key=lambda r: r[1])]
    trees = [tree([r[2] for r in members]) for _, members in groups]
    root, upper = tree([top for top, _ in trees])
    return {(source, row[0]): (top, root, sha(*own, *above))
            for (source, members), (top, proofs), above in zip(groups, trees, upper) for row, own in zip(members, proofs)}


def proved(spark, rows: list[tuple]) -> list:
    found = manifest.with_proofs(spark.createDataFrame(rows, SCHEMA))
    return found.withColumns({"folded": manifest.folded_root("leaf"), "digest": manifest.proof_digest()}).collect()


def test_equals_a_tree_built_row_by_row(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 70_000, 2**40, 2**63 - 1]
    rows = [(i, "odd ids", sha("a", str(i)), "") for i in ids]
    rows += [(i * 7 - 900, "several rounds", sha("b", str(i)), "") for i in range(4097)]
    rows += [(5, None, sha("c"), ""), (5, "", sha("d"), None), (5, "É", sha("e"), ""), (5, "Z", sha("f"), "")]
    rows += [(i, f"group {i % 19}", sha("g", str(i)), "") for i in range(333)]
    found = proved(spark, rows)
    assert {(r["source"], r["doc_id"]): (r["subroot"], r["root"], r["digest"]) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r["folded"] == r["root"] for r in found)


def test_one_row_and_no_row(spark):
    (row,) = proved(spark, [(3, "s", sha("x"), "")])
    assert row["subroot"] == row["root"] == row["folded"] == sha("x") and row["digest"] == sha()
    assert proved(spark, []) == []


def test_rows_that_share_an_id(spark):
    low, high = sorted([sha("x"), sha("y")])
    found = proved(spark, [(1, "s", high, ""), (1, "s", low, ""), (1, "s", low, "again"), (2, "s", sha("z"), "")])
    assert sorted((r["doc_id"], r["leaf"] == high, r["folded"] == r["root"]) for r in found) == [
        (1, False, True), (1, False, True), (1, True, False), (2, False, True)]


def test_row_digest_tells_null_from_text(spark):
    row = spark.range(1).select(
        manifest.row_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é:")).alias("a"), manifest.row_digest(F.lit("-")).alias("b"),
        manifest.row_digest(F.lit(None).cast("string")).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (sha("2:12", "-", "3:é:"), sha("1:-"), sha("-"))


def test_changed_texts_do_not_verify(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = document_manifest(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        changed = crc32(str(row["doc_id"]).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text)
        assert row["verified"] == (not changed)
