"""Count sheets and POS price feeds exported as CSV files.

Each file is read whole by one task (``binaryFile`` plus Python's ``csv``), so
rows keep their file order: ``src_row`` is the record's row number in the file,
2 for the first record after the header, and later rules such as "last row per
barcode wins" can rely on it.  All fields stay text; a leading byte-order mark is
dropped.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.functions.numbers import count_value
from larder.functions.text import trimmed
from larder.operators.catalog import conform_price_feed

# Header of the count sheet export and the column each header fills.
SHEET_HEADERS = {
    "Brand": "brand", "Description": "description", "UPC": "upc", "Cases On Hand": "cases_on_hand",
    "items Per Case/Unit": "items_per_case", "Size": "size", "Our Cost": "our_cost", "Expiry Date": "expiry_date",
    "Amount Taken": "amount_taken", "Date Taken": "date_taken",
}
# Header of the POS price export and the column each header fills.
FEED_HEADERS = {
    "UPCcode": "upc_code", "TOAST_UPCCODE": "alt_upc_code", "Branddescription": "brand_description",
    "Sizedescription": "size_description", "Expandeddescription": "expanded_description",
    "POSdescription": "pos_description", "Activeprice": "active_price", "Price": "price",
}


def _reader(columns: Sequence[str], headers: dict[str, str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                text = bytes(content).decode("utf-8-sig", errors="replace")
                rows = csv.reader(io.StringIO(text, newline=""))
                header = next(rows, None)
                if header is None:
                    continue
                index = {headers[h.strip()]: i for i, h in enumerate(header) if h.strip() in headers}
                for n, row in enumerate(rows, start=2):
                    out.append([path, n] + [row[index[c]] if c in index and index[c] < len(row) else None
                                            for c in columns])
            yield pd.DataFrame(out, columns=["file", "src_row", *columns])
    return read


def read_csv_files(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """Every ``.csv`` file under ``path`` as text rows with file and row number."""
    columns = list(dict.fromkeys(headers.values()))
    schema = StructType([StructField("file", StringType()), StructField("src_row", LongType())]
                        + [StructField(c, StringType()) for c in columns])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path", "content")
    return files.mapInPandas(_reader(columns, headers), schema)


def read_inventory_csv(spark: SparkSession, path: str, require_description: bool = True) -> DataFrame:
    """Count sheets as text rows plus ``cases`` (blank or invalid is 0, fractions kept).

    Fields are trimmed.  The catalogue load drops rows without a description;
    the count comparison keeps them (``require_description=False``).
    """
    raw = read_csv_files(spark, path, SHEET_HEADERS)
    text = [c for c in raw.columns if c not in ("file", "src_row")]
    out = raw.select(F.col("file").alias("sheet_file"), "src_row",
                     *[trimmed(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in text],
                     count_value(F.col("cases_on_hand")).alias("cases"))
    return out.where(F.col("description") != "") if require_description else out


def read_price_feed(spark: SparkSession, path: str, profile: str = "active_first") -> DataFrame:
    """POS price exports cleaned under a price profile; ``feed_row`` numbers rows in file order."""
    raw = read_csv_files(spark, path, FEED_HEADERS)
    # rows of later files (in path order) come after all rows of earlier ones; the
    # offset table has one row per file
    sizes = raw.groupBy("file").agg(F.max("src_row").alias("last"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("last").over(before), F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, "file").select(
        (F.col("offset") + F.col("src_row") - 1).cast("bigint").alias("feed_row"),
        *[c for c in raw.columns if c not in ("file", "src_row")])
    return conform_price_feed(numbered, profile)
