"""CSV sinks: daily report folders, the semicolon audience export and
per-report CSV files whose columns follow each report's own header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Text comes back as it was written: case, white space, quotes and line breaks stay.
AS_WRITTEN = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: NULL is written as nothing and '' as a pair of quotes; a reader told of another mark for NULL keeps them apart.
NO_TEXT = "\x00"
#: The export's fields end at semicolons, and NULL and '' are both written as nothing.
EXPORT = {**AS_WRITTEN, "sep": ";"}


def write_daily_csv(df: DataFrame, root: str, days: Iterable[str], column: str = "partition_date") -> None:
    """Comma CSV with header, one ``<column>=<day>`` folder per day.

    Days with rows are replaced by one write with dynamic partition
    overwrite; days of the run that produced no rows are replaced by an empty
    folder, so a rerun never leaves a stale report behind.  Other days are
    untouched.  The write itself counts the rows of each day."""
    days = sorted(set(days))
    if not days:
        return
    rows = Observation()
    counts = [F.count(F.when(F.col(column) == day, 1)).alias(day) for day in days]
    (df.observe(rows, *counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .options(**AS_WRITTEN).partitionBy(column).csv(root))
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for day in days:
        if not rows.get[day]:
            empty.write.mode("overwrite").options(**AS_WRITTEN).csv(f"{root.rstrip('/')}/{column}={day}")


def read_daily_csv(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All days written by ``write_daily_csv``; '' stays apart from NULL."""
    return spark.read.schema(schema).options(**AS_WRITTEN, multiLine=True, nullValue=NO_TEXT).csv(root).select(schema.names)


def write_export_csv(df: DataFrame, path: str) -> None:
    """';'-separated CSV with header, overwriting ``path``; NULL and '' are
    both written as an empty field, any other value so that it reads back."""
    df.write.mode("overwrite").options(**EXPORT, emptyValue="", nullValue="").csv(path)


def read_export_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An export written by ``write_export_csv``; an empty field is NULL."""
    return spark.read.schema(schema).options(**EXPORT, multiLine=True).csv(path)


def csv_field(c) -> F.Column:
    """One CSV field: quoted (with doubled quotes) only when it holds a comma,
    quote or line break; NULL as an empty field."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def write_report_csv(lines: DataFrame, path: str, key: str = "report_id", order: str = "row_index") -> None:
    """Write pre-rendered CSV lines (``value``) as one file per ``key``, sorted
    by ``order`` so the header line (order -1) comes first."""
    (lines.repartition(key).sortWithinPartitions(key, order)
          .select(key, "value").write.mode("overwrite").partitionBy(key).text(path))
