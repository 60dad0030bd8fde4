"""Headed CSV input and output for the raw feeds.

Reading binds columns by header name, never by position: the file is read
as text and each declared column is converted with `try_cast`, so reordered
columns land correctly and an unreadable or empty field becomes NULL. A path
may be one file or a folder of part files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from simsight.sources.raw import conform

# Text layout of zone-less timestamps in exported CSV.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file or folder. With `schema`, columns are matched by
    name and cast to the declared types; without, types are inferred.

    A large file is split among tasks. With `multi_line`, fields may hold line
    breaks, and each file is then read by one task.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    return conform(raw, schema, path, strict=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace `path` with a headed CSV folder of `df`.

    NULL becomes an empty field; text is written unchanged and quoted only
    where it holds a delimiter, quote or line break. Timestamps are written as
    yyyy-MM-ddTHH:mm:ss with a fraction only when it is non-zero.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = _iso_text(c)
        cols.append(c.alias(field.name))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def _iso_text(ts):
    """yyyy-MM-ddTHH:mm:ss, plus the fraction with trailing zeros trimmed when
    it is not zero. The cast keeps zone-less times as they are, whatever the
    session's time zone; formatting functions would pass through that zone."""
    return F.translate(ts.cast("string"), " ", "T")
