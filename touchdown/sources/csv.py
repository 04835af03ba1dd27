"""CSV with a header row that reads back exactly what was written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Field texts read as missing values besides the empty field.
DEFAULT_NULL_TOKENS = ("N/A", "NA")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header row.

    Fields holding the delimiter or a quote are quoted, inner quotes are
    doubled, nulls become empty fields, and spaces at the ends of values are
    kept (Spark's writer trims them by default).
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with a header into ``schema``.

    Fields are read as text first, so that an empty field and every token in
    ``null_tokens`` become null before the typed cast.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    tokens = [t for t in null_tokens]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if tokens:
            c = F.when(c.isin(*tokens), F.lit(None)).otherwise(c)
        if not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType) if hasattr(c, "try_cast") else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
