"""Bilingual code dictionaries from code-per-language rows.

Spanish and English rows of a code are paired by an inner equi-join on the
code: a code missing a language disappears and duplicate texts multiply, which
is how the dictionary is defined.  It is fixed-width:
codes keep 10 characters and texts 100, trailing spaces removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staylytics.operators.relational import filter_equals, pair_translations
from staylytics.sinks.tables import ensure_table, replace_table

SPANISH, ENGLISH = "S", "E"
# Widths of the dictionary's fixed-width columns.
CODE_WIDTH = 10
TEXT_WIDTH = 100

DICTIONARY_SCHEMA = StructType([
    StructField("code", StringType()), StructField("es_description", StringType()),
    StructField("en_description", StringType()),
])


def fixed_width(c, n: int):
    """Hive CHAR(n) reading of text: first n characters, trailing spaces removed."""
    return F.rtrim(F.substring(c, 1, n))


def translation_pairs(texts: DataFrame) -> DataFrame:
    """Spanish-English pairs of every code of every code table, untruncated."""
    return pair_translations(texts, ["code_table", "code"], "lang", "description", (SPANISH, ENGLISH))


def code_dictionary(texts: DataFrame, table_code: str) -> DataFrame:
    """(code, es_description, en_description) of one code table, ordered by code."""
    one = filter_equals(texts, {"code_table": table_code})
    pairs = pair_translations(one, ["code"], "lang", "description", (SPANISH, ENGLISH))
    return pairs.select(
        fixed_width(F.col("code"), CODE_WIDTH).alias("code"),
        fixed_width(F.col("es_description"), TEXT_WIDTH).alias("es_description"),
        fixed_width(F.col("en_description"), TEXT_WIDTH).alias("en_description"),
    ).orderBy("code")


def refresh_code_dictionary(spark: SparkSession, texts: DataFrame, table_code: str, target: str, folder: str) -> None:
    """Create the dictionary table if absent and replace its whole content, kept below ``folder``."""
    ensure_table(spark, target, DICTIONARY_SCHEMA, location=f"{folder}/empty", comments={
        "code": "Code, at most 10 characters", "es_description": "Spanish text, at most 100 characters",
        "en_description": "English text, at most 100 characters"})
    replace_table(code_dictionary(texts, table_code), target, folder)


def dictionary_gaps(texts: DataFrame) -> DataFrame:
    """Codes missing a language, repeated, or with unknown language marks."""
    g = texts.groupBy("code_table", "code").agg(
        F.count(F.when(F.col("lang") == SPANISH, 1)).alias("es_rows"),
        F.count(F.when(F.col("lang") == ENGLISH, 1)).alias("en_rows"),
        F.count(F.when(~F.col("lang").isin(SPANISH, ENGLISH), 1)).alias("other_rows"),
    ).where((F.col("es_rows") != 1) | (F.col("en_rows") != 1) | (F.col("other_rows") > 0))
    problem = (F.when((F.col("es_rows") == 0) | (F.col("en_rows") == 0), F.lit("missing"))
               .when((F.col("es_rows") > 1) | (F.col("en_rows") > 1), F.lit("duplicate"))
               .otherwise(F.lit("unknown_lang")))
    return g.withColumn("problem", problem)
