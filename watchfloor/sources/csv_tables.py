"""CSV I/O for exporting tables to other systems. Round trips are lossless, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them. By default, Spark treats backslashes and NUL characters as special.
RFC_4180_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's defaults would also trim whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    **RFC_4180_QUOTING,
    "header": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Values may contain line breaks, so the files are not splittable. Limit each to what one task can handle.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with RFC 4180 CSV files, each with a header row."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing if a header or value does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
