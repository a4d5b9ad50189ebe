"""CSV files that lose nothing: any tool can read them, and reading them back
gives every value again or fails.

Quotes inside a field are doubled, line breaks stay inside their quotes, and no
blanks are trimmed.  Null, NaN and empty text are all written as nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.columns import no_nan

FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
# ISO 8601 with the offset, so that the instant doesn't depend on a session's zone
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header line into the new folder ``path``.

    A file with line breaks inside fields is read by one task, so files are kept
    to ``rows_per_file`` rows."""

    def text(field: T.StructField):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, INSTANT)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = no_nan(c)
        return c.cast("string").alias(field.name)

    df.select(*map(text, df.schema)).write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line as ``schema``.

    Columns are found by their header, in any order; others are ignored.  A
    missing column, a row with too many or too few fields, or a field that isn't
    of its declared type stops the load."""
    raw = spark.read.options(**FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False).csv(path)

    def value(field: T.StructField):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return c
        typed = c.try_cast(field.dataType)
        problem = F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), c)
        return F.when(c.isNotNull() & typed.isNull(), F.raise_error(problem)).otherwise(typed).alias(field.name)

    return raw.select(*map(value, schema))
