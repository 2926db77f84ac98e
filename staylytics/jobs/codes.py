"""Code dictionary jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.plans import codes as P
from staylytics.sources.tables import read_table
from staylytics.workspace import run_folder

# The code table whose dictionary is refreshed by default.
DEFAULT_CODE_TABLE = "ERRORS"


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_texts")


def code_dictionary_refresh(spark: SparkSession, root: str, table_code: str = DEFAULT_CODE_TABLE,
                            target: str = "code_dictionary") -> DataFrame:
    """Replace the dictionary table with the bilingual dictionary of one code table, and read it back."""
    P.refresh_code_dictionary(spark, _texts(spark, root), table_code, target, run_folder(spark, "dictionary"))
    return spark.table(target)


def code_translation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Spanish and English texts of every code of every code table, untruncated."""
    return P.translation_pairs(_texts(spark, root)).select("code_table", "code", "es_description", "en_description")


def code_dictionary_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Codes that the dictionary would lose or duplicate."""
    return P.dictionary_gaps(_texts(spark, root))


CODE_DICTIONARY_REFRESH_SQL = """
SELECT rtrim(substr(s.code, 1, 10)) AS code, rtrim(substr(s.description, 1, 100)) AS es_description,
  rtrim(substr(e.description, 1, 100)) AS en_description
FROM code_texts s JOIN code_texts e ON s.code = e.code
WHERE s.code_table = 'ERRORS' AND e.code_table = 'ERRORS' AND s.lang = 'S' AND e.lang = 'E'
ORDER BY 1
"""

CODE_TRANSLATION_PAIRS_SQL = """
SELECT s.code_table, s.code, s.description AS es_description, e.description AS en_description
FROM code_texts s JOIN code_texts e ON s.code_table = e.code_table AND s.code = e.code
WHERE s.lang = 'S' AND e.lang = 'E'
"""

CODE_DICTIONARY_GAPS_SQL = """
SELECT * , CASE WHEN es_rows = 0 OR en_rows = 0 THEN 'missing' WHEN es_rows > 1 OR en_rows > 1 THEN 'duplicate'
  ELSE 'unknown_lang' END AS problem
FROM (SELECT code_table, code, count(CASE WHEN lang = 'S' THEN 1 END) AS es_rows,
        count(CASE WHEN lang = 'E' THEN 1 END) AS en_rows,
        count(CASE WHEN lang NOT IN ('S', 'E') THEN 1 END) AS other_rows
      FROM code_texts GROUP BY code_table, code)
WHERE es_rows <> 1 OR en_rows <> 1 OR other_rows > 0
"""
