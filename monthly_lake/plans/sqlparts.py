"""Shared pieces of the reference SQL (DuckDB dialect) that states what the analytics return.

Each analytic module composes its reference queries from these pieces as top-level constants; tests run
them over the same Parquet tables, registered as views under their table names, and compare.
"""

from __future__ import annotations

from monthly_lake.specs import MONEY_COLUMNS, PAYROLL, REGISTER, REMARKS


def money_sql(col: str) -> str:
    """The decimal-comma reading rule in DuckDB."""
    return f"TRY_CAST(trim(replace({col}, ',', '.')) AS DECIMAL(15,2))"


def digits_sql(col: str) -> str:
    return f"regexp_replace({col}, '[^0-9]', '', 'g')"


CURRENT_RELEASES_CTE = """cur_rel AS (
  SELECT release_id, period FROM (
    SELECT release_id, period,
           row_number() OVER (PARTITION BY period ORDER BY revision DESC, published_at DESC) AS rn
    FROM releases WHERE http_status = 200 AND content_type = 'application/zip'
  ) WHERE rn = 1
)"""

_PAYROLL_TEXT = ", ".join(["ano", "mes", "id_servidor_portal", "cpf", "nome"])
_PAYROLL_MONEY = ",\n         ".join(f"{money_sql(c)} AS {c}" for c in MONEY_COLUMNS)

# Distinct current payroll lines with a cpf, amounts parsed.
CURRENT_PAYROLL_CTE = (
    CURRENT_RELEASES_CTE
    + """,
cur_pay_raw AS (
  SELECT DISTINCT r.period, p.* EXCLUDE (release_id, file_name, file_time)
  FROM payroll_lines p JOIN cur_rel r USING (release_id)
  WHERE p.cpf IS NOT NULL
),
cur_pay AS (
  SELECT period, """
    + _PAYROLL_TEXT
    + """,
         """
    + _PAYROLL_MONEY
    + """
  FROM cur_pay_raw
)"""
)

# Current register rows of each period's own register file (the copy files excluded), id present.
CURRENT_REGISTER_CTE = (
    CURRENT_RELEASES_CTE
    + """,
cur_reg AS (
  SELECT r.period, g.* EXCLUDE (release_id, file_name, file_time)
  FROM register_lines g JOIN cur_rel r USING (release_id)
  WHERE g.file_name = r.period || '_Cadastro.csv' AND g.id_servidor_portal IS NOT NULL
)"""
)

# Distinct current remark lines with cpf and id present.
CURRENT_REMARKS_CTE = (
    CURRENT_RELEASES_CTE
    + """,
cur_rem AS (
  SELECT DISTINCT r.period, m.* EXCLUDE (release_id, file_name, file_time)
  FROM remark_lines m JOIN cur_rel r USING (release_id)
  WHERE m.cpf IS NOT NULL AND m.id_servidor_portal IS NOT NULL
)"""
)

REGISTER_COLUMNS = ", ".join(REGISTER.columns)
REMARKS_COLUMNS = ", ".join(REMARKS.columns)
PAYROLL_COLUMNS = ", ".join(PAYROLL.columns)
