"""Delimited text lines typed by a field list, with Hive text semantics.

Lines are split on a literal separator with no quoting; ``\\N`` is NULL; a
bad number is NULL; a missing trailing field is NULL; fixed-width text keeps
its first ``n`` characters without trailing spaces; an empty text field stays
''.  Parsing is one projection of built-in expressions, so it stays in
whole-stage codegen and scales with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = r"\N"

# Spark type for each declared field type; CHAR widths are given as ("char", n).
NUMERIC_TYPES = {"int": "int", "smallint": "smallint", "bigint": "bigint"}


def typed_field(parts: Column, index: int, ftype: str | tuple[str, int]) -> Column:
    """Field ``index`` (0-based) of a split line, typed."""
    raw = F.get(parts, index)
    raw = F.when(raw != F.lit(NULL_MARK), raw)
    if isinstance(ftype, tuple):
        _, width = ftype
        return F.rtrim(F.substring(raw, 1, width))
    if ftype == "string":
        return raw
    return raw.try_cast(NUMERIC_TYPES[ftype])


def parse_delimited(df: DataFrame, fields: Sequence[tuple[str, str | tuple[str, int]]], line_col: str = "line",
                    sep: str = "|", keep: Sequence[str] = ()) -> DataFrame:
    """Split ``line_col`` on ``sep`` (all fields, trailing empty ones kept) and
    type each field of ``fields``; extra trailing fields are ignored."""
    parts = F.split(F.col(line_col), "\\" + sep if sep in "|.*+?^$()[]{}\\" else sep, -1)
    return df.select(*keep, *[typed_field(parts, i, t).alias(n) for i, (n, t) in enumerate(fields)])
