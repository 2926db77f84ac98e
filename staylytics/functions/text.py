"""Text helpers shared by every job: blank tests, packing and URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Integer text: optional sign and decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal text: optional sign, digits, optional fraction after '.'.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Any JSON-style number, including exponents.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or the empty string (never NULL itself)."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def nullif_blank(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c != F.lit(""), c)


def first_nonblank(preferred: Column | str, fallback: Column | str) -> Column:
    """The preferred value unless it is NULL or '', else the fallback as it is."""
    return F.coalesce(nullif_blank(preferred), col_(fallback))


def to_iso_date(c: Column | str) -> Column:
    """A DATE from text written exactly as yyyy-MM-dd; anything else gives NULL."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def to_int_strict(c: Column | str, dtype: str = "int") -> Column:
    """Integer text (sign and digits only) cast to ``dtype``; otherwise NULL."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def concat_with_placeholder(*cols: Column | str, sep: str = "|", placeholder: str = "*") -> Column:
    """Join values with ``sep``; NULL becomes ``placeholder`` and '' stays empty."""
    return F.concat_ws(sep, *[F.coalesce(col_(c).cast("string"), F.lit(placeholder)) for c in cols])


def texts_digest(*cols: Column | str) -> Column:
    """SHA-256 of several texts as 32 bytes: equal only if each text is equal or NULL in both."""
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in map(col_, cols)]
    return F.unhex(F.sha2(F.concat(*texts), 256))


def form_encode(c: Column | str) -> Column:
    """Form-encode text: letters, digits and '_.-~' kept, space as '+', other bytes %XX.

    Spark's ``url_encode`` keeps '*' and escapes '~'; both are corrected so the
    result is the usual application/x-www-form-urlencoded value.
    """
    enc = F.url_encode(col_(c).cast("string"))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def shortest_double_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain notation with at least one fraction digit between 1e-4 and 1e16
    ('1.0', '120.5', '0.0001', '12345678.0'), and 'd.ddde+XX' style outside.
    Spark prints doubles the Java way, with an exponent from 1e7 and below 1e-3,
    so those spans are re-spelled here with column expressions.
    """
    c = col_(c)
    s = c.cast("string")
    neg = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, r"^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)E", 1)
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    digits = F.when(F.length(digits) > 1, F.regexp_replace(digits, r"0+$", "")).otherwise(digits)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    # 1e7 <= |x| < 1e16: shift the point right by exp places.
    int_part = F.rpad(digits, exp + 1, "0")
    frac_part = F.substring(digits, exp + 2, 64)
    big = F.concat(int_part, F.lit("."), F.when(frac_part == "", F.lit("0")).otherwise(frac_part))
    # 1e-4 <= |x| < 1e-3: exp == -4.
    small = F.concat(F.lit("0.000"), digits)
    sci_mant = F.when(F.length(digits) > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 64))).otherwise(digits)
    sci = F.concat(
        sci_mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    respelled = (
        F.when((exp >= 7) & (exp < 16), big)
        .when(exp == -4, small)
        .otherwise(sci)
    )
    out = F.when(mant == "", s).otherwise(F.concat(neg, respelled))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.isnan(c), F.lit("nan")).otherwise(out)


def json_object(text: Column | str) -> tuple[Column, Column]:
    """The parsed value of a text, and whether the text is one JSON object and nothing else.

    Read as the only element of an array, a text can't carry anything after its first value."""
    c = F.col(text) if isinstance(text, str) else text
    values = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    alone = F.try_variant_get(values, "$[1]", "variant").isNull()
    is_object = F.coalesce(c.rlike(r"^\s*\{") & values.isNotNull() & alone, F.lit(False))
    return F.try_variant_get(values, "$[0]", "variant"), is_object


# A number that may stand outside a JSON text's strings, and what leads from one such number to the next.
MAYBE_NUMBER = r"[:\[,]\s*-?[0-9]"
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_members(text: Column | str, members: str) -> tuple[Column, Column]:
    """The named members of a text that is one JSON object, and whether it is one.

    A number is read as it is written, '120.50' and not '120.5', where its
    member is declared a string: it gets quotes before the parser sees it.
    Of members with one name the last counts."""
    c = col_(text)

    def only_element(t: Column, fields: str) -> Column:
        # As the only element of an array, a text can't carry anything after its first value.
        return F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<struct<{fields}>>", STRICT_JSON)

    has_numbers = c.rlike(MAYBE_NUMBER)
    parsed = only_element(F.when(has_numbers, F.regexp_replace(c, NEXT_NUMBER, '$1"$2"')).otherwise(c), members)
    elements = F.when(has_numbers, F.size(only_element(c, "_: string"))).otherwise(F.size(parsed))
    return F.get(parsed, F.lit(0)), F.coalesce(c.rlike(r"^\s*\{") & (elements == 1), F.lit(False))
