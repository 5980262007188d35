"""Why each organ's gross payroll changed since the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from monthly_lake.plans.current import current_register, paid_persons
from monthly_lake.plans.payroll import GROSS, gross_per_person_month
from monthly_lake.plans.register import period_index
from monthly_lake.plans.sqlparts import CURRENT_PAYROLL_CTE
from monthly_lake.sources.lines import LineStore

PERSON, ORGAN = "id_servidor_portal", "codigo_org_lotacao"
PARTS = ("joined_brl", "moved_in_brl", "changed_brl", "moved_out_brl", "left_brl")


def organ_memberships(store: LineStore) -> DataFrame:
    """Each paid person's gross pay of a month, once for every organ on their register rows of that month.

    Persons without a register row belong to the organ NULL; an unreadable amount counts as 0.
    """
    gross = gross_per_person_month(store).withColumn("gross", F.coalesce("gross", F.lit(0).cast(DecimalType(25, 2))))
    organs = current_register(store).select("period", PERSON, ORGAN).distinct()
    return gross.join(organs, ["period", PERSON], "left")


def payroll_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """For each month and organ, the gross payroll, that of the month before, and the five parts of the difference.

    Persons are new to the payroll (``joined_brl``), come from other organs (``moved_in_brl``), are paid differently
    (``changed_brl``), are now in other organs only (``moved_out_brl``) or aren't paid any more (``left_brl``). The previous
    sum and the parts add up to the new sum.

    A person's months meet in one task, where each is compared with its neighbours: one shuffle by person serves all
    five parts. What each month adds to its own row and to the next month's is summed before it is shuffled by organ.
    """
    store = LineStore(spark, source)
    members = organ_memberships(store).join(period_index(paid_persons(store)), "period")
    person = Window.partitionBy(PERSON).orderBy("idx")
    in_organ = Window.partitionBy(PERSON, ORGAN).orderBy("idx")
    members = members.withColumns({
        "_paid_before": F.count(F.lit(1)).over(person.rangeBetween(-1, -1)) > 0,
        "_paid_after": F.count(F.lit(1)).over(person.rangeBetween(1, 1)) > 0,
    }).withColumns({
        "_gross_before": F.max("gross").over(in_organ.rangeBetween(-1, -1)),
        "_stays": F.count(F.lit(1)).over(in_organ.rangeBetween(1, 1)) > 0,
    })
    gross, before, stays = F.col("gross"), F.col("_gross_before"), F.col("_stays")
    here = {
        "period": F.col("period"), "prev_period": F.col("prev_period"), "gross_brl": gross,
        "joined_brl": F.when(~F.col("_paid_before"), gross),
        "moved_in_brl": F.when(F.col("_paid_before") & before.isNull(), gross),
        "changed_brl": gross - before,
    }
    later = {
        "period": F.col("next_period"), "prev_period": F.col("period"), "prev_gross_brl": gross,
        "moved_out_brl": F.when(F.col("_paid_after") & ~stays, -gross),
        "left_brl": F.when(~F.col("_paid_after"), -gross),
    }
    sums = ("prev_gross_brl", *PARTS, "gross_brl")
    nothing = F.lit(0)

    def entry(values: dict) -> F.Column:
        amounts = [F.coalesce(values.get(c, nothing), nothing).cast(DecimalType(25, 2)).alias(c) for c in sums]
        return F.struct(values["period"].alias("period"), values["prev_period"].alias("prev_period"), *amounts)

    entries = members.select(ORGAN, F.inline(F.array(entry(here), entry(later))))
    entries = entries.where("period IS NOT NULL AND prev_period IS NOT NULL")
    return entries.groupBy("period", ORGAN, "prev_period").agg(*[F.sum(c).cast(DecimalType(25, 2)).alias(c) for c in sums])


PAYROLL_CHANGE_BREAKDOWN_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
g AS (
  SELECT period, id_servidor_portal AS id, coalesce(sum({GROSS}), 0) AS gross FROM cur_pay
  WHERE id_servidor_portal IS NOT NULL GROUP BY ALL
),
organs AS (
  SELECT DISTINCT r.period, id_servidor_portal AS id, codigo_org_lotacao AS organ FROM register_lines JOIN cur_rel r USING (release_id)
  WHERE file_name = r.period || '_Cadastro.csv'
),
members AS (SELECT g.*, organ FROM g LEFT JOIN organs o ON o.period = g.period AND o.id = g.id),
months AS (SELECT period, lag(period) OVER (ORDER BY period) AS prev_period FROM (SELECT DISTINCT period FROM g)),
now AS (SELECT period, prev_period, id, organ, gross FROM members JOIN months USING (period) WHERE prev_period IS NOT NULL),
old AS (SELECT m.period, m.prev_period, b.id, b.organ, b.gross FROM months m JOIN members b ON b.period = m.prev_period),
parts AS (
  SELECT n.period, n.prev_period, n.organ, o.gross AS prev_gross, n.gross,
         CASE WHEN o.id IS NOT NULL THEN 'changed'
              WHEN EXISTS (SELECT 1 FROM g WHERE g.period = n.prev_period AND g.id = n.id) THEN 'moved_in' ELSE 'joined' END AS part
  FROM now n LEFT JOIN old o ON o.period = n.period AND o.id = n.id AND o.organ IS NOT DISTINCT FROM n.organ
  UNION ALL
  SELECT o.period, o.prev_period, o.organ, o.gross, NULL,
         CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.period = o.period AND g.id = o.id) THEN 'moved_out' ELSE 'left' END
  FROM old o WHERE NOT EXISTS (SELECT 1 FROM now n WHERE n.period = o.period AND n.id = o.id AND n.organ IS NOT DISTINCT FROM o.organ)
)
SELECT period, organ, prev_period, coalesce(sum(prev_gross), 0)::DECIMAL(25,2),
       coalesce(sum(gross) FILTER (part = 'joined'), 0)::DECIMAL(25,2), coalesce(sum(gross) FILTER (part = 'moved_in'), 0)::DECIMAL(25,2),
       coalesce(sum(gross - prev_gross) FILTER (part = 'changed'), 0)::DECIMAL(25,2),
       coalesce(-sum(prev_gross) FILTER (part = 'moved_out'), 0)::DECIMAL(25,2), coalesce(-sum(prev_gross) FILTER (part = 'left'), 0)::DECIMAL(25,2),
       coalesce(sum(gross), 0)::DECIMAL(25,2)
FROM parts GROUP BY ALL"""
