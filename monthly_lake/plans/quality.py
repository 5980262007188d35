"""Data-quality jobs over the published lines: formats, late rows, repeats, parse failures and quarantine.

These read every published line (all revisions), not only current content, since they describe what was
published. Wide per-column checks are aggregated as one pass of per-column sums and unpivoted afterwards,
so rows are never multiplied by the number of columns before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.functions.files import period_from_file_name
from monthly_lake.functions.money import is_parse_failure, parse_decimal_comma
from monthly_lake.functions.text import digits_only, has_digit
from monthly_lake.operators.stats import count_by_period, count_rows
from monthly_lake.operators.tables import write_partitioned_table, write_table
from monthly_lake.operators.transforms import derive_columns, drop_null_keys
from monthly_lake.plans.sqlparts import digits_sql, money_sql
from monthly_lake.session import checkpoint_dir
from monthly_lake.sources.lines import LINEAGE, LineStore, release_periods
from monthly_lake.specs import MONEY_COLUMNS, PAYROLL

LINE_TABLES = ("register_lines", "remark_lines", "payroll_lines")
MASKED = "^\\*\\*\\*\\.[0-9]{3}\\.[0-9]{3}-\\*\\*\\z"
FULLY_MASKED = "***.***.***-**"


def cpf_class(c: str = "cpf") -> F.Column:
    """'null', 'masked', 'fully_masked', 'padded' (white space around one of those) or 'other'."""
    col = F.col(c)
    trimmed = F.regexp_replace(col, "^[\\s\\u00A0]+|[\\s\\u00A0]+$", "")
    well_formed = trimmed.rlike(MASKED) | (trimmed == FULLY_MASKED)
    return (
        F.when(col.isNull(), "null")
        .when(col.rlike(MASKED), "masked")
        .when(col == FULLY_MASKED, "fully_masked")
        .when((trimmed != col) & well_formed, "padded")
        .otherwise("other")
    )


def cpf_format_profile(spark: SparkSession, source: str) -> DataFrame:
    """How taxpayer numbers are written, per line table, period and class."""
    store = LineStore(spark, source)
    periods = release_periods(store.releases)
    parts = [
        store.table(t).select("release_id", F.lit(t).alias("table_name"), cpf_class().alias("class")) for t in LINE_TABLES
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        rows.join(periods, "release_id")
        .groupBy("table_name", "period", "class")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


_CPF_CLASS_SQL = """CASE WHEN cpf IS NULL THEN 'null'
       WHEN regexp_full_match(cpf, '\\*\\*\\*\\.[0-9]{3}\\.[0-9]{3}-\\*\\*') THEN 'masked'
       WHEN cpf = '***.***.***-**' THEN 'fully_masked'
       WHEN regexp_replace(cpf, '^\\s+|\\s+$', '', 'g') <> cpf
        AND (regexp_full_match(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '\\*\\*\\*\\.[0-9]{3}\\.[0-9]{3}-\\*\\*')
             OR regexp_replace(cpf, '^\\s+|\\s+$', '', 'g') = '***.***.***-**') THEN 'padded'
       ELSE 'other' END"""

CPF_FORMAT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.period, {_CPF_CLASS_SQL} AS class, count(*) AS n_rows
FROM {t} JOIN releases r USING (release_id) GROUP BY ALL"""
    for t in LINE_TABLES
)


def late_rows_report(spark: SparkSession, source: str) -> DataFrame:
    """Lines whose year and month, as written, differ from their release's period (NULLs included)."""
    store = LineStore(spark, source)
    periods = release_periods(store.releases)
    parts = [
        store.table(t).select("release_id", "ano", "mes", F.lit(t).alias("table_name"))
        for t in ("remark_lines", "payroll_lines")
    ]
    rows = parts[0].unionByName(parts[1]).join(periods, "release_id")
    late = rows.where(~F.concat("ano", "mes").eqNullSafe(F.col("period")))
    return late.groupBy("table_name", "release_id", "ano", "mes", "period").agg(F.count(F.lit(1)).alias("n_rows"))


LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, release_id, ano, mes, r.period, count(*) AS n_rows
FROM {t} JOIN releases r USING (release_id)
WHERE (ano || mes) IS DISTINCT FROM r.period GROUP BY ALL"""
    for t in ("remark_lines", "payroll_lines")
)


def dedup_exact_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines, distinct lines and exact repeats of each published register file (NULLs compare equal).

    Lines are told apart by a digest, so that a task holds 32 bytes of each different line. Every field goes into it with its
    length, or as a mark if it is NULL, so different lines never give the same text.
    """
    reg = LineStore(spark, source).register
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in reg.columns if c not in LINEAGE]
    line = F.unhex(F.sha2(F.concat(*fields), 256)).alias("_line")
    groups = reg.groupBy(*LINEAGE, line).agg(F.count(F.lit(1)).alias("_n"))
    return (
        groups.groupBy("release_id", "file_name")
        .agg(F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_repeated", F.col("n_lines") - F.col("n_distinct"))
    )


DEDUP_EXACT_LINES_SQL = """SELECT release_id, file_name, count(*) AS n_lines,
       count(DISTINCT register_lines) AS n_distinct, count(*) - count(DISTINCT register_lines) AS n_repeated
FROM register_lines GROUP BY release_id, file_name"""


def money_parse_failures(spark: SparkSession, source: str) -> DataFrame:
    """Per payroll file and money column, the published amounts that do not read as numbers."""
    pay = LineStore(spark, source).payroll
    sums = pay.groupBy("release_id", "file_name").agg(
        *[F.count(F.when(is_parse_failure(c), 1)).alias(c) for c in MONEY_COLUMNS]
    )
    long = sums.unpivot(["release_id", "file_name"], list(MONEY_COLUMNS), "column_name", "n_failed")
    return long.where(F.col("n_failed") > 0)


MONEY_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT release_id, file_name, '{c}' AS column_name, count(*) AS n_failed FROM payroll_lines
WHERE {c} IS NOT NULL AND {money_sql(c)} IS NULL GROUP BY release_id, file_name"""
    for c in MONEY_COLUMNS
)


def quarantine_reasons(pay: DataFrame, periods: DataFrame) -> DataFrame:
    """Payroll lines with parsed amounts and an array ``reasons`` of every rule they break (empty for clean lines)."""
    parsed = pay.join(periods, "release_id").withColumns({f"_{c}": parse_decimal_comma(c) for c in MONEY_COLUMNS})
    bad_amount = F.lit(False)
    for c in MONEY_COLUMNS:
        bad_amount = bad_amount | (F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    reasons = F.array(
        F.when(F.col("cpf").isNull(), F.lit("null_cpf")),
        F.when(F.col("cpf").isNotNull() & ~has_digit("cpf"), F.lit("blank_cpf")),
        F.when(bad_amount, F.lit("bad_amount")),
        F.when(~F.concat("ano", "mes").eqNullSafe(F.col("period")), F.lit("period_mismatch")),
    )
    amounts = [F.col(f"_{c}").alias(c) if c in MONEY_COLUMNS else F.col(c) for c in pay.columns]
    return parsed.select(*amounts, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def quarantine_bad_rows(
    spark: SparkSession, source: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Quarantine rows of the payroll lines, one for each line and reason.

    With ``database`` set, the clean lines are saved as its payroll table, cleaned and laid out as the payroll load
    does it, and the quarantine as ``<database>.payroll_quarantine``; the saved quarantine is returned.
    """
    store = LineStore(spark, source)
    tagged = quarantine_reasons(store.payroll, release_periods(store.releases))
    if database is not None:
        checkpoint_dir(spark)
        tagged = tagged.checkpoint(eager=True)  # both tables come from one reading of the amounts
        clean = derive_columns(
            tagged.where(F.size("reasons") == 0), {"cpf": digits_only("cpf"), "nome_arquivo": F.col("file_name")}
        )
        write_partitioned_table(
            clean.select(*PAYROLL.table_columns), f"{database}.{PAYROLL.table}", cluster_by="cpf", location=location
        )
    bad = tagged.select(
        "release_id", "file_name", "id_servidor_portal", "ano", "mes", F.explode("reasons").alias("reason")
    )
    return bad if database is None else write_table(bad, f"{database}.payroll_quarantine")


_ANY_BAD_SQL = " OR ".join(f"({c} IS NOT NULL AND {money_sql(c)} IS NULL)" for c in MONEY_COLUMNS)
QUARANTINE_BAD_ROWS_SQL = f"""WITH t AS (SELECT p.*, r.period FROM payroll_lines p JOIN releases r USING (release_id))
SELECT release_id, file_name, id_servidor_portal, ano, mes, 'null_cpf' AS reason FROM t WHERE cpf IS NULL
UNION ALL
SELECT release_id, file_name, id_servidor_portal, ano, mes, 'blank_cpf' FROM t
WHERE cpf IS NOT NULL AND NOT regexp_matches(cpf, '[0-9]')
UNION ALL
SELECT release_id, file_name, id_servidor_portal, ano, mes, 'bad_amount' FROM t WHERE {_ANY_BAD_SQL}
UNION ALL
SELECT release_id, file_name, id_servidor_portal, ano, mes, 'period_mismatch' FROM t
WHERE (ano || mes) IS DISTINCT FROM period"""


# ---------------------------------------------------------------- value-level readers and row steps


def parse_gross_values(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct published gross amount and its decimal reading."""
    pay = LineStore(spark, source).payroll
    values = pay.select(F.col("remuneracao_basica_bruta_brl").alias("value")).where(F.col("value").isNotNull())
    return values.distinct().select("value", parse_decimal_comma("value").alias("amount"))


PARSE_GROSS_VALUES_SQL = f"""SELECT DISTINCT remuneracao_basica_bruta_brl AS value, {money_sql('remuneracao_basica_bruta_brl')} AS amount
FROM payroll_lines WHERE remuneracao_basica_bruta_brl IS NOT NULL"""


def file_name_periods(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct file or entry name with the year and month text of its leading token."""
    store = LineStore(spark, source)
    names = [store.table(t).select("file_name") for t in LINE_TABLES]
    names.append(store.archive_members.select(F.col("member_name").alias("file_name")))
    allnames = names[0]
    for n in names[1:]:
        allnames = allnames.unionByName(n)
    ano, mes = period_from_file_name("file_name")
    return allnames.where(F.col("file_name").isNotNull()).distinct().select("file_name", ano.alias("ano"), mes.alias("mes"))


FILE_NAME_PERIODS_SQL = """WITH n AS (
  SELECT file_name FROM register_lines UNION SELECT file_name FROM remark_lines
  UNION SELECT file_name FROM payroll_lines UNION SELECT member_name FROM archive_members
), p AS (SELECT file_name, split_part(file_name, '_', 1) AS prefix FROM n WHERE file_name IS NOT NULL)
SELECT file_name, substr(prefix, 1, 4) AS ano, substr(prefix, 5, 2) AS mes FROM p"""


def remarks_with_cpf(spark: SparkSession, source: str) -> DataFrame:
    """The remark lines whose taxpayer number is present, unchanged (the loads' only row filter)."""
    return drop_null_keys(LineStore(spark, source).remarks, ["cpf"])


REMARKS_WITH_CPF_SQL = "SELECT * FROM remark_lines WHERE cpf IS NOT NULL"


def register_derivations(spark: SparkSession, source: str) -> DataFrame:
    """The register load's derivations applied to the lines: digits-only ids, file name and its period."""
    reg = drop_null_keys(LineStore(spark, source).register, ["cpf"])
    ano, mes = period_from_file_name("file_name")
    derived = derive_columns(
        reg,
        {
            "cpf": digits_only("cpf"),
            "matricula": digits_only("matricula"),
            "nome_arquivo": F.col("file_name"),
            "ano": ano,
            "mes": mes,
        },
    )
    return derived.select("release_id", "file_name", "id_servidor_portal", "cpf", "matricula", "nome_arquivo", "ano", "mes")


REGISTER_DERIVATIONS_SQL = f"""SELECT release_id, file_name, id_servidor_portal, {digits_sql('cpf')} AS cpf,
       {digits_sql('matricula')} AS matricula, file_name AS nome_arquivo,
       substr(split_part(file_name, '_', 1), 1, 4) AS ano, substr(split_part(file_name, '_', 1), 5, 2) AS mes
FROM register_lines WHERE cpf IS NOT NULL"""


def payroll_counts_by_written_period(spark: SparkSession, source: str) -> DataFrame:
    """Payroll lines with a taxpayer number per (ano, mes) as written, all revisions and repeats included."""
    pay = LineStore(spark, source).payroll.where(F.col("cpf").isNotNull())
    return count_by_period(pay)


PAYROLL_COUNTS_BY_WRITTEN_PERIOD_SQL = """SELECT ano, mes, count(*) AS num_linhas FROM payroll_lines
WHERE cpf IS NOT NULL GROUP BY ano, mes"""


def line_table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row count of each line table, repeats included."""
    store = LineStore(spark, source)
    parts = [count_rows(store.table(t)).select(F.lit(t).alias("table_name"), "total_rows") for t in LINE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LINE_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows FROM {t}" for t in LINE_TABLES
)

