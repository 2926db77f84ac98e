"""Column expressions of the web-traffic jobs: flags, prices, hotel labels,
paid-search attribution, time labels and lead-time buckets.

All are built-in Spark expressions, so they stay inside whole-stage codegen,
and all use ``try_*`` forms so that dirty text gives NULL under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.text import col_, is_blank, not_blank, to_iso_date

# Funnel page types, exact text as the tag manager writes them.
RATE_SEARCH_PAGE = "reserva | funnel-tarifas"
CONFIRMATION_PAGE = "reserva | funnel-confirmacion"

# Query parameter that carries the paid-search keyword, the medium it forces
# and how many of its characters become the source.
PAID_SEARCH_PARAM = "esl-k"
PAID_SEARCH_MEDIUM = "sem"
PAID_SOURCE_LENGTH = 10

# Star-count labels, from one star to five, then the five-star luxury label
# and the LIKE pattern that selects it.
STAR_LABELS = ["Una_estrella", "Dos_estrellas", "Tres_estrellas", "Cuatro_estrellas", "Cinco_estrellas"]
GRAND_LUXURY_LABEL = "Cinco_estrellas_gran_lujo"
GRAND_LUXURY_PATTERN = "%gran_lujo%"

# Lead-time bucket upper edges in days, and the label above the last edge.
LEAD_EDGES = [0, 7, 14, 21, 30, 60, 90]
LEAD_OVERFLOW_LABEL = "+90"


def text_flag(c: Column | str) -> Column:
    """1 if the text is exactly 'true', else 0 (NULL included)."""
    return F.when(col_(c) == F.lit("true"), 1).otherwise(0)


def page_flag(page_type: Column | str, page: str) -> Column:
    return F.when(col_(page_type) == F.lit(page), 1).otherwise(0)


def presence_flag(c: Column | str) -> Column:
    """1 if the value is neither NULL nor ''."""
    return F.when(not_blank(c), 1).otherwise(0)


def zero_if_blank(c: Column | str, dtype: str) -> Column:
    """NULL or '' gives 0; other text is cast to ``dtype``; unparsable gives NULL."""
    c = col_(c)
    return F.when(is_blank(c), F.lit(0).cast(dtype)).otherwise(c.try_cast(dtype))


def gated(condition: Column, value: Column | str, dtype: str | None = None) -> Column:
    """The value where the condition holds, else 0 (not NULL)."""
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    return F.when(condition, col_(value)).otherwise(zero)


def count_char(c: Column | str, char: str) -> Column:
    """Occurrences of one character in the text."""
    c = col_(c)
    return F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))


def star_category(explicit: Column | str, raw: Column | str) -> Column:
    """Hotel category: a non-blank explicit label wins; otherwise count '*' in raw.

    Blank raw text gives ''; five stars with ``gran_lujo`` (``_`` is any single
    character, case-sensitive) give the grand-luxury label; other counts NULL.
    """
    explicit, raw = col_(explicit), col_(raw)
    stars = count_char(raw, "*")
    by_stars = F.when((stars == 5) & raw.like(GRAND_LUXURY_PATTERN), F.lit(GRAND_LUXURY_LABEL))
    for n in range(5, 0, -1):
        by_stars = by_stars.when(stars == n, F.lit(STAR_LABELS[n - 1]))
    return (
        F.when(not_blank(explicit), explicit)
        .when(is_blank(raw), F.lit(""))
        .otherwise(by_stars)
    )


def url_param(url: Column | str, key: str) -> Column:
    """First value of a query parameter, not percent-decoded.

    '' when present without a value, NULL when absent or when the URL is not a
    valid URI (a raw space or '|' invalidates it).
    """
    return F.try_parse_url(col_(url), F.lit("QUERY"), F.lit(key))


def paid_search(url: Column | str, medium: Column | str, source: Column | str) -> tuple[Column, Column]:
    """(medium, source) after paid-search attribution from the URL parameter."""
    p = url_param(url, PAID_SEARCH_PARAM)
    paid = p.isNotNull() & (p != F.lit(""))
    return (
        F.when(paid, F.lit(PAID_SEARCH_MEDIUM)).otherwise(col_(medium)),
        F.when(paid, F.substring(p, 1, PAID_SOURCE_LENGTH)).otherwise(col_(source)),
    )


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp as 'yyyy-MM-dd' text."""
    return F.to_date(col_(ts)).cast("string")


def minute_label(ts: Column | str) -> Column:
    """Unpadded 'hour:minute' label: 09:05 gives '9:5'."""
    ts = col_(ts)
    return F.concat(F.hour(ts).cast("string"), F.lit(":"), F.minute(ts).cast("string"))


def lead_days(stay: Column | str, ts: Column | str) -> Column:
    """Calendar days from the hit date to a yyyy-MM-dd stay date; NULL if invalid."""
    return F.datediff(to_iso_date(stay), F.to_date(col_(ts)))


def lead_bucket(days: Column | str, edges: Sequence[int] = LEAD_EDGES, overflow: str = LEAD_OVERFLOW_LABEL) -> Column:
    """Bucket label: NULL or <= first edge gives the first edge; then the next edge
    at or above the value; above the last edge gives ``overflow``."""
    d = col_(days)
    expr = F.when(d.isNull() | (d <= edges[0]), F.lit(str(edges[0])))
    for edge in edges[1:]:
        expr = expr.when(d <= edge, F.lit(str(edge)))
    return expr.otherwise(F.lit(overflow))
