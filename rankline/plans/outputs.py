"""Where jobs write their side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankline.session import scratch_table


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` when given, else a fresh folder for this run under the shared checkpoint folder."""
    return out.rstrip("/") if out else scratch_table(spark, job)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` as one new table folder; an existing folder is an error, never replaced."""
    writer = df.write
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
