"""The three table loads: scan landed files, clean by the dataset spec, save partitioned and clustered.

One loader runs every spec: rename raw headers, drop rows without a cpf (before cleaning, so a cpf that
cleans to '' stays), reduce ids to digits, parse decimal-comma money, record the source file name and, for
the register, take the period from it. All cleaning is built-in column expressions in one projection, and
the ``IS NOT NULL`` filter reaches the CSV reader. The table is written once, already clustered by cpf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.functions.files import period_from_file_name
from monthly_lake.functions.money import parse_decimal_comma
from monthly_lake.functions.text import digits_only
from monthly_lake.operators.stats import profile_numeric, profile_text, table_statistics
from monthly_lake.operators.tables import write_partitioned_table
from monthly_lake.operators.transforms import derive_columns, drop_null_keys, rename_columns
from monthly_lake.sources.csv_scan import FILE_COL, scan_family
from monthly_lake.specs import PAYROLL, REGISTER, REMARKS, SPECS, DatasetSpec

DEFAULT_DATABASE = "public_informations"


def clean_dataset(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Apply the spec to a scan that carries ``__source_file``: rename, filter, derive, order columns."""
    df = rename_columns(raw, spec.rename)
    df = drop_null_keys(df, ["cpf"])
    exprs = {c: digits_only(c) for c in spec.digit_columns}
    exprs.update({c: parse_decimal_comma(c) for c in spec.money_columns})
    exprs["nome_arquivo"] = F.col(FILE_COL)
    if spec.period_from_file:
        ano, mes = period_from_file_name(FILE_COL)
        exprs["ano"], exprs["mes"] = ano, mes
    df = derive_columns(df, exprs, drop=[FILE_COL])
    tail = ["nome_arquivo", "ano", "mes"] if spec.period_from_file else ["nome_arquivo"]
    head = [c for c in df.columns if c not in tail]
    return df.select(*head, *tail)


def cleaned_scan(spark: SparkSession, landing_root: str, spec: DatasetSpec, infer_schema: bool = False) -> DataFrame:
    return clean_dataset(scan_family(spark, landing_root, spec, infer_schema), spec)


def load_dataset(
    spark: SparkSession,
    landing_root: str,
    spec: DatasetSpec,
    database: str = DEFAULT_DATABASE,
    format: str = "parquet",
    location: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Scan all landed files of ``spec``'s family, clean them and replace ``database.<table>``.

    The table is partitioned by ``ano``, ``mes`` and clustered by ``cpf`` (range-partitioned and sorted
    within each partition), written once. Returns the saved table.
    """
    cleaned = cleaned_scan(spark, landing_root, spec, infer_schema)
    return write_partitioned_table(
        cleaned, f"{database}.{spec.table}", ("ano", "mes"), format=format, cluster_by="cpf", location=location
    )


def load_register(spark, landing_root, database=DEFAULT_DATABASE, format="parquet", location=None) -> DataFrame:
    """Register: scan, rename, drop NULL cpf, digits-only cpf and matricula, file name and its period."""
    return load_dataset(spark, landing_root, REGISTER, database, format, location)


def load_remarks(spark, landing_root, database=DEFAULT_DATABASE, format="parquet", location=None) -> DataFrame:
    """Remarks: scan (values may span lines), rename, drop NULL cpf, digits-only cpf, file name."""
    return load_dataset(spark, landing_root, REMARKS, database, format, location)


def load_payroll(
    spark, landing_root, database=DEFAULT_DATABASE, format="parquet", location=None, infer_schema=False
) -> DataFrame:
    """Payroll: scan as text (or inferred types), rename, parse 34 amounts, drop NULL cpf, digits-only cpf."""
    return load_dataset(spark, landing_root, PAYROLL, database, format, location, infer_schema)


def saved_table_statistics(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """table_statistics of the three saved tables, combined; a table not created yet gives no rows."""
    parts = [
        table_statistics(spark.table(f"{database}.{s.table}"), s.table)
        for s in SPECS
        if spark.catalog.tableExists(f"{database}.{s.table}")
    ]
    if not parts:
        schema = "table_name string, ano string, mes string, num_linhas bigint, total_rows bigint, total_cols int"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_payroll_table(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Profile of each money column of the saved payroll table (n, mean, sample stddev, min, max)."""
    return profile_numeric(spark.table(f"{database}.{PAYROLL.table}"), PAYROLL.money_columns)


PAYROLL_TEXT_COLUMNS = ("ano", "mes", "id_servidor_portal", "cpf", "nome", "nome_arquivo")


def describe_payroll_text(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The describe-style profile of the saved payroll table's text columns."""
    return profile_text(spark.table(f"{database}.{PAYROLL.table}"), PAYROLL_TEXT_COLUMNS)
