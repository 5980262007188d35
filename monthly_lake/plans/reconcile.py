"""Reconcile landed files with the tables saved from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.operators.transforms import rename_columns
from monthly_lake.session import checkpoint_dir
from monthly_lake.sources.csv_scan import FILE_COL, scan_family
from monthly_lake.specs import SPECS


def reconcile_landing(spark: SparkSession, landing_root: str, database: str) -> DataFrame:
    """Per saved table and landed file: data records landed, rows saved and records dropped for NULL cpf.

    The law landed_rows = saved_rows + null_cpf is checked before the result is returned: files that break it
    fail the run with an error naming them.
    """
    parts = []
    for spec in SPECS:
        scanned = rename_columns(scan_family(spark, landing_root, spec), spec.rename)
        landed = scanned.groupBy(F.col(FILE_COL).alias("nome_arquivo")).agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count(F.when(F.col("cpf").isNull(), 1)).alias("null_cpf"),
        )
        saved = (
            spark.table(f"{database}.{spec.table}")
            .groupBy("nome_arquivo")
            .agg(F.count(F.lit(1)).alias("saved_rows"))
        )
        both = landed.join(saved, "nome_arquivo", "full").select(
            F.lit(spec.table).alias("table_name"),
            "nome_arquivo",
            F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
            F.coalesce("saved_rows", F.lit(0)).alias("saved_rows"),
            F.coalesce("null_cpf", F.lit(0)).alias("null_cpf"),
        )
        parts.append(both)
    checkpoint_dir(spark)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint(eager=True)
    broken = out.where("landed_rows != saved_rows + null_cpf").select("table_name", "nome_arquivo").collect()
    if broken:
        raise ValueError("landing and table disagree for " + ", ".join(f"{r[0]}/{r[1]}" for r in broken))
    return out
