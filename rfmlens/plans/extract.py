"""Dashboard extract: the detail table written as files a dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources import tables
from .detail import DETAIL_COLUMNS, DETAIL_SCHEMA_DDL, persona_detail_of
from .reports import write_delimited


def write_extract(detail: DataFrame, out_dir: str) -> DataFrame:
    """Write ``detail`` to ``out_dir`` as Parquet and as CSV with a header; read the Parquet back.

    ``out_dir`` must not exist yet: nothing is written into an existing folder.
    """
    spark = detail.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(out_dir)
    detail.write.mode("errorifexists").parquet(f"{out_dir}/parquet")
    typed = spark.read.schema(DETAIL_SCHEMA_DDL).parquet(f"{out_dir}/parquet")
    write_delimited(typed, f"{out_dir}/csv")
    return typed.select(*DETAIL_COLUMNS)


def dashboard_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the persona detail table for the dashboard (Parquet and CSV) and return it read back."""
    detail = persona_detail_of(tables.invoice_lines(spark, tables_dir), tables.persona_rules(spark, tables_dir))
    return write_extract(detail, out_dir or new_output_dir(spark, "dashboard-extract"))
