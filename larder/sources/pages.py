"""Saved API response pages read back into a table.

Record pages hold ``{"data": [record, ...]}``; report pages hold
``{"message": {"columns": [...], "result": [row, ...]}}`` where rows that are
not objects are skipped.  Each file is one page; files are read whole as text
(one row per file) and parsed with ``from_json``, so no page passes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType


MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_record_pages(spark: SparkSession, path: str, schema: StructType, envelope: str = "data",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Records of every page file under ``path`` as rows of ``schema``, with page and position.

    ``options`` go to the JSON parser (timestamp formats, for instance); by default
    timestamps are read with microseconds.
    """
    opts = {"timestampFormat": MICROS, "timestampNTZFormat": MICROS, **(options or {})}
    pages = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("page"), F.col("value").alias("body"))
    if envelope == "data":
        items = F.get_json_object("body", "$.data")
    else:
        items = F.get_json_object("body", "$.message.result")
    raw = pages.select("page", F.posexplode(F.from_json(items, ArrayType(StringType()))).alias("pos", "raw"))
    objects = raw.where(F.col("raw").startswith("{"))
    return objects.select("page", (F.col("pos") + 1).alias("position"),
                          F.from_json("raw", schema, opts).alias("r")).select("page", "position", "r.*")
