"""Tab-separated text with a header line, written and read with a schema.

Timestamps are written with all six fractional digits (Spark's default
format keeps only milliseconds), NULLs as empty fields, so a round trip
returns the same values, NULL as NULL and never as the text 'null'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def _options() -> dict[str, str]:
    return {
        "sep": "\t",
        "header": "true",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        "nullValue": "",
        "emptyValue": "",
    }


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as tab-separated text files under ``path``."""
    df.write.mode("overwrite").options(**_options()).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read tab-separated text with a header, using the declared schema."""
    return spark.read.schema(schema).options(**_options(), mode="FAILFAST").csv(path)
