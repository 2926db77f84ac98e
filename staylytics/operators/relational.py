"""Relational building blocks: filters, lookups, keyed joins and
per-key version selection.

Joins never rely on a side being small without checking it: ``sized_broadcast``
counts at most ``max_rows + 1`` rows of the candidate side and only then hints
a broadcast; a larger side is left to a shuffled join, which AQE may still
turn into a broadcast or split for skew at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the rows of a lookup table that may be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """ANDed exact equalities."""
    cond = F.lit(True)
    for k, v in conditions.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond)


def filter_entity_period(df: DataFrame, id_col: str, ids: Iterable[str], date_col: str, start: str, end: str) -> DataFrame:
    """Rows of the given entities whose date lies in [start, end]."""
    return df.where(F.col(id_col).isin(list(ids)) & F.col(date_col).between(F.lit(start), F.lit(end)))


def rule_slice(rules: DataFrame, field: str, field_col: str = "field",
               search_col: str = "search_string", replace_col: str = "replace_string") -> DataFrame:
    """The (search, replace) pairs of one rule field, matched exactly."""
    return rules.where(F.col(field_col) == F.lit(field)).select(
        F.col(search_col).alias("_search"), F.col(replace_col).alias("_replace")
    )


def lookup_replace(df: DataFrame, rules: DataFrame, targets: Mapping[str, tuple[str, str]],
                   field_col: str = "field", search_col: str = "search_string",
                   replace_col: str = "replace_string") -> DataFrame:
    """Rewrite whole values through exact-match rules, one pass per target.

    ``targets`` maps an output column to ``(input column, rule field)``.  Each
    target is a left equi-join with that field's rules: no match or a NULL
    replacement keeps the input value; several matching rules give several
    rows, one per rule.  Rules are not chained.  The rule slices are
    broadcast when their size is bounded."""
    out = df
    for target, (source, field) in targets.items():
        sl = sized_broadcast(rule_slice(rules, field, field_col, search_col, replace_col))
        joined = out.join(sl, out[source] == sl["_search"], "left")
        out = joined.withColumn(target, F.coalesce(F.col("_replace"), F.col(source))).drop("_search", "_replace")
    return out


def key_counts(keys: DataFrame, key: str, name: str = "copies") -> DataFrame:
    """One row per distinct key with how often it occurs (partial aggregation
    runs map-side, so a key repeated a billion times costs one row per task)."""
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def consent_join(df: DataFrame, allowed: DataFrame, key: str, dedupe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``allowed``, keeping only ``df``'s columns.

    Without ``dedupe`` an id listed n times yields n copies of the row, as an
    inner join would.  The list is pre-aggregated to (key, copies) first, so
    the join is one-to-one whatever the repetition, and the copies are
    regenerated locally afterwards."""
    counts = key_counts(allowed.select(key), key, "_copies")
    joined = df.join(counts, key, "inner")
    if dedupe:
        return joined.drop("_copies")
    return repeat_rows(joined, "_copies").select(*df.columns)


# Copies of a row are made in lists of this length, so a task holds one list at a time.
COPIES_AT_ONCE = 10_000


def repeat_rows(df: DataFrame, count_col: str, at_once: int = COPIES_AT_ONCE) -> DataFrame:
    """Each row repeated ``count_col`` times, in place."""
    n, size = F.col(count_col), F.lit(at_once).cast("long")
    lists = df.withColumn("_list", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size))))
    copies = F.sequence(F.lit(1).cast("long"), F.least(size, n - F.col("_list") * size))
    return lists.withColumn("_copy", F.explode(copies)).drop("_copy", "_list", count_col)


def new_rows(batch: DataFrame, target_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not yet in the target (insert-if-absent).

    A NULL key part never matches; duplicates within the batch are all kept."""
    tk = target_keys.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = batch[k] == tk[f"_t_{k}"]
        cond = c if cond is None else cond & c
    return batch.join(tk, cond, "left_anti")


def pair_translations(df: DataFrame, keys: Sequence[str], lang_col: str, text_col: str,
                      languages: tuple[str, str] = ("S", "E"),
                      names: tuple[str, str] = ("es_description", "en_description")) -> DataFrame:
    """Inner join of the first-language slice with the second-language slice on
    ``keys``: a key missing either language is dropped, duplicates multiply."""
    a = df.where(F.col(lang_col) == F.lit(languages[0])).select(*keys, F.col(text_col).alias(names[0]))
    b = df.where(F.col(lang_col) == F.lit(languages[1])).select(*keys, F.col(text_col).alias(names[1]))
    return a.join(b, list(keys), "inner")


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5, position: str = "position") -> DataFrame:
    """First ``n`` rows in an explicit order, numbered from 1.

    ``orderBy(...).limit(n)`` plans a top-k per task followed by one merge of
    at most ``n`` rows per task, never a full sort."""
    from pyspark.sql import Window

    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              earliest: bool = False, prefix: str = "") -> DataFrame:
    """Per key, the value columns of the row with the greatest (or smallest)
    ``order`` tuple, as one hash-partitioned aggregation with map-side
    combining, so a hot key never gathers its rows into one task."""
    pick = F.min_by if earliest else F.max_by
    chosen = pick(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_v")
    agg = df.groupBy(*keys).agg(chosen)
    return agg.select(*keys, *[F.col(f"_v.{v}").alias(prefix + v) for v in values])


def derive_fields(df: DataFrame, expressions: Mapping[str, Column | str]) -> DataFrame:
    """Add named derived columns from a table of Column objects or SQL
    expression text; a NULL input propagates, so a missing input leaves its
    output NULL rather than failing the row."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in expressions.items()})
