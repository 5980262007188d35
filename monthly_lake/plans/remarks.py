"""Remarks analytics over each period's current remarks (distinct lines with cpf and id present)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.functions.text import fold_text
from monthly_lake.plans.current import current_remarks
from monthly_lake.plans.sqlparts import CURRENT_REMARKS_CTE
from monthly_lake.sources.lines import LineStore


def remarks_per_person(spark: SparkSession, source: str) -> DataFrame:
    """How many remarks each person has and over which months."""
    rem = current_remarks(LineStore(spark, source))
    return rem.groupBy("id_servidor_portal").agg(
        F.count(F.lit(1)).alias("n_remarks"),
        F.countDistinct("period").alias("n_periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


REMARKS_PER_PERSON_SQL = f"""WITH {CURRENT_REMARKS_CTE}
SELECT id_servidor_portal, count(*) AS n_remarks, count(DISTINCT period) AS n_periods,
       min(period) AS first_period, max(period) AS last_period
FROM cur_rem GROUP BY id_servidor_portal"""


def remark_text_search(spark: SparkSession, source: str, term: str = "decisao judicial") -> DataFrame:
    """Remarks that mention ``term``, ignoring case, accents and line breaks."""
    rem = current_remarks(LineStore(spark, source))
    needle = fold_text(F.lit(term))
    return rem.where(F.contains(fold_text("observacao"), needle)).select(
        "period", "id_servidor_portal", "ano", "mes", "observacao"
    )


REMARK_TEXT_SEARCH_SQL = f"""WITH {CURRENT_REMARKS_CTE}
SELECT period, id_servidor_portal, ano, mes, observacao FROM cur_rem
WHERE contains(regexp_replace(lower(strip_accents(observacao)), '[\\s\\x{{00A0}}]+', ' ', 'g'), 'decisao judicial')"""


def latest_remark_per_person(spark: SparkSession, source: str) -> DataFrame:
    """Each person's most recent remark: the least text of their latest month, and that month's distinct count."""
    rem = current_remarks(LineStore(spark, source)).where(F.col("observacao").isNotNull())
    per_month = rem.groupBy("id_servidor_portal", "period").agg(
        F.min("observacao").alias("observacao"), F.countDistinct("observacao").alias("n_in_period")
    )
    latest = per_month.groupBy("id_servidor_portal").agg(
        F.max(F.struct("period", "observacao", "n_in_period")).alias("_l")
    )
    return latest.select("id_servidor_portal", "_l.period", "_l.observacao", "_l.n_in_period")


LATEST_REMARK_PER_PERSON_SQL = f"""WITH {CURRENT_REMARKS_CTE},
m AS (SELECT id_servidor_portal, period, min(observacao) AS observacao, count(DISTINCT observacao) AS n_in_period
      FROM cur_rem WHERE observacao IS NOT NULL GROUP BY id_servidor_portal, period)
SELECT id_servidor_portal, period, observacao, n_in_period FROM (
  SELECT *, row_number() OVER (PARTITION BY id_servidor_portal ORDER BY period DESC) AS rn FROM m
) WHERE rn = 1"""
