"""Raw offer cards as CSV files that read back exactly as they were.

Texts are written as they are, inside quotes: empty text is ``""`` and a null
is ``\\N``. A text that is itself backslashes and an N gets one more backslash,
which reading takes away. Times are UTC with microseconds. The one thing that
doesn't survive is a NUL character right after a quotation mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.sources.tables import OFFER_CARDS_SCHEMA

NULL = r"\N"
FORMAT = {
    "header": True, "multiLine": True, "lineSep": "\n", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": NULL, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
ROWS_A_FILE = 1_000_000  # a file with line breaks inside texts is read by one task


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(name)).alias(name) if kind == "string" else F.col(name) for name, kind in df.dtypes])


def write_cards_csv(cards: DataFrame, folder: str) -> None:
    """Write the cards as CSV files with a header, replacing earlier files of this job in ``folder``."""
    (_texts(cards, lambda c: F.regexp_replace(c, r"\A(\\+N)\z", r"\\$1"))
     .write.mode("overwrite").options(**FORMAT, emptyValue='""', maxRecordsPerFile=ROWS_A_FILE).csv(folder))


def read_cards_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cards of ``write_cards_csv``; a damaged line fails the job."""
    rows = spark.read.schema(OFFER_CARDS_SCHEMA).options(**FORMAT, emptyValue="", mode="FAILFAST").csv(folder)
    return _texts(rows, lambda c: F.regexp_replace(c, r"\A\\(\\+N)\z", "$1"))


# Expected-result SQL (DuckDB, over the stored tables as views), used to test the round trip.
RAW_CARDS_SQL = "SELECT DISTINCT * FROM offer_cards"
