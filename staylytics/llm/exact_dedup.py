"""Exact deduplication of texts behind a two-pass Bloom filter.

Pass one hashes every text into the cells of a Bloom filter and keeps the cells
that were hit more than once, as bitmaps.  Pass two tests every row against
them: a row with a cell of its own has a unique text and goes straight through;
only the rest, possible copies, are shuffled and grouped by the text's SHA-256.
A false alarm costs one shuffled row and never changes a result.

The filter grows with the table, so that few rows raise a false alarm.  Its
bitmaps are the only thing that is broadcast, and ``MOST_FILTER_BITS / 8`` bytes
(128 MB) are their limit.  When a corpus outgrows that, more rows take the exact
path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root

ASCII_SPACE = " \t\n\x0b\x0c\r"
#: At this load and two hashes, one row with a unique text in 70 or fewer raises an alarm.
BITS_PER_ROW = 16
MOST_FILTER_BITS = 1 << 30
HASHES = 2


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    return reduce(lambda c, s: F.replace(c, F.lit(s), F.lit("")), ASCII_SPACE, F.coalesce(text, F.lit("")))


def filter_size(rows: int) -> int:
    """Cells of the filter for a table: a power of two."""
    return min(MOST_FILTER_BITS, 1 << (BITS_PER_ROW * max(1, rows) - 1).bit_length())


def _cell(key: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) + 1


def _repeated_cells(keys: DataFrame, bits: int) -> DataFrame:
    """Bitmaps (bucket, bitmap) of the filter cells that more than one row hits."""
    cells = keys.select(F.explode(F.array(*[_cell(F.col("_key"), i, bits) for i in range(HASHES)])).alias("cell"))
    hit_again = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1")
    return hit_again.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")
    )


def _with_alarm(rows: DataFrame, bitmaps: DataFrame, bits: int) -> DataFrame:
    """Add ``_alarm``: every cell of the row's key is hit more than once."""
    alarm = F.lit(True)
    for i in range(HASHES):
        cell = _cell(F.col("_key"), i, bits)
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{i}"), F.col("bitmap").alias(f"_bitmap{i}")))
        rows = rows.join(side, F.bitmap_bucket_number(cell) == F.col(f"_bucket{i}"), "left")
        position = F.bitmap_bit_position(cell).cast("int")
        byte = F.substring(F.col(f"_bitmap{i}"), F.floor(position / 8).cast("int") + 1, F.lit(1))
        bit = F.shiftright(F.conv(F.hex(byte), 16, 10).cast("int"), 0).bitwiseAND(
            F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), (position % 8) + 1)
        )
        alarm = alarm & F.coalesce(bit != 0, F.lit(False))
    return rows.withColumn("_alarm", alarm).drop(*[f"_{n}{i}" for n in ("bucket", "bitmap") for i in range(HASHES)])


def _resolved(docs: DataFrame, id_column: str, text_column: str, filter_bits: int | None) -> tuple[DataFrame, DataFrame]:
    """(_row, _id, _key, _keep, _size): every input row with the id that stays for its text.

    Rows that are alone for certain and possible copies come as two tables."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("_row"),
        F.col(id_column).alias("_id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("_chars"),
        F.sha2(squeezed(F.col(text_column)), 256).alias("_key"),
    )
    keys = rows.select("_id", "_chars", "_key").checkpoint()
    filter_bits = filter_bits or filter_size(keys.count())
    bitmaps = _repeated_cells(keys, filter_bits).checkpoint()

    # The largest (length, inverted id) is the longest original with the smallest id; a null id loses.
    best = F.max(F.struct("_chars", F.bitwise_not("_id").alias("inverted")))
    groups = (
        _with_alarm(keys, bitmaps, filter_bits)
        .where("_alarm")
        .groupBy("_key")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("_size"))
        .select("_key", F.bitwise_not("best.inverted").alias("_keep"), "_size")
        .checkpoint()
    )
    tested = _with_alarm(rows, bitmaps, filter_bits)
    columns = ["_row", "_id", "_key", "_keep", "_size"]
    alone = tested.where(~F.col("_alarm")).withColumns({"_keep": F.col("_id"), "_size": F.lit(1).cast("long")})
    copies = tested.where("_alarm").join(groups, "_key")
    return alone.select(columns), copies.select(columns)


def copy_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they agree after ASCII white space is deleted; a null
    text is empty, and all empty texts are equal.  Of equal texts the one with
    the most code points stays, then the smallest id; a null id comes
    last among the longest.  Rows repeated with the same id are counted each
    and share their decision.  An empty table gives an empty report; further
    columns of the input are ignored.

    Returns (doc_id, keep_id, group_size, kept, text_sha256)."""
    alone, copies = _resolved(docs, id_column, text_column, filter_bits)
    return alone.unionByName(copies).select(
        F.col("_id").alias("doc_id"),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_key").alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One document of each text, with all its columns; rules as in ``copy_report``.

    Of rows that repeat the id that stays, any one with its text is kept."""
    alone, copies = _resolved(docs, id_column, text_column, filter_bits)
    # Of most texts a single row is left here; the exchange leaves the join before it free to split a hot text.
    once = copies.where(F.col("_id").eqNullSafe(F.col("_keep"))).repartition("_key").dropDuplicates(["_key"])
    return alone.unionByName(once).select("_row.*")


#: DuckDB statement of ``copy_report`` over a view ``documents``.
COPY_REPORT_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM keyed
WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
