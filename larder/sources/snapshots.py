"""Writing results as new snapshots.

Parquet has no multi-table transactions, so a job never overwrites its inputs:
each run writes every table to a new folder under an output root and writes a
manifest (tables, row counts, failures) last.  Readers take the newest folder
that has a manifest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_dir(out_root: str) -> str:
    """A fresh folder for one run under ``out_root``."""
    return f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex}"


def write_tables(run_dir: str, tables: dict[str, DataFrame], fmt: str = "parquet") -> dict[str, int]:
    """Write each table to ``run_dir/<name>`` and return the row counts read back."""
    counts = {}
    for name, df in tables.items():
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").format(fmt).save(path)
        counts[name] = df.sparkSession.read.format(fmt).load(path).count()
    return counts


def write_manifest(spark: SparkSession, run_dir: str, counts: dict[str, int], failed: list[str] | None = None,
                   extra: dict | None = None) -> None:
    """Write the run's manifest last: one JSON text file."""
    doc = {"tables": counts, "failed": failed or [], **(extra or {})}
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(f"{run_dir}/_manifest")


def read_manifest(spark: SparkSession, run_dir: str) -> dict:
    return json.loads(spark.read.text(f"{run_dir}/_manifest").first()[0])


def write_with_rejects(df: DataFrame, reasons: str, run_dir: str, name: str) -> dict[str, int]:
    """Valid rows (empty ``reasons`` array) to ``<name>``, the others to ``<name>_rejected`` with
    their reasons; returns the row counts and the rejected count per reason."""
    from pyspark.sql import functions as F
    bad = F.size(F.col(reasons)) > 0
    counts = write_tables(run_dir, {name: df.where(~bad).drop(reasons), f"{name}_rejected": df.where(bad)})
    written = df.sparkSession.read.parquet(f"{run_dir}/{name}_rejected")
    for r in written.select(F.explode(reasons).alias("reason")).groupBy("reason").count().collect():
        counts[f"rejected:{r.reason}"] = r["count"]
    return counts
