"""Monthly payroll totals as they were known after each publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from monthly_lake.functions.money import parse_decimal_comma
from monthly_lake.plans.payroll import GROSS
from monthly_lake.plans.sqlparts import PAYROLL_COLUMNS, money_sql
from monthly_lake.session import broadcast_if_small
from monthly_lake.sources.lines import MAX_RELEASES, LineStore, line_digest, real_releases
from monthly_lake.specs import PAYROLL


def line_changes(store: LineStore) -> DataFrame:
    """``release_id, pay_month, change, gross``: a line added (1) or withdrawn (-1) by a publication of its period.

    A line is compared only with itself in the period's other publications, so no publication is read against all
    earlier ones.
    """
    in_order = Window.partitionBy("period").orderBy("published_at", "release_id")
    releases = real_releases(store.releases).select(
        "release_id", "period", F.row_number().over(in_order).alias("nth"), F.lead("release_id").over(in_order).alias("next_release")
    )
    month = F.concat("ano", F.when(F.length("mes") == 1, F.concat(F.lit("0"), F.col("mes"))).otherwise(F.col("mes")))
    lines = store.payroll.where("cpf IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL").select(
        "release_id", line_digest(PAYROLL.columns).alias("line"), month.alias("pay_month"), parse_decimal_comma(GROSS).alias("gross")
    )
    held = lines.join(broadcast_if_small(releases, MAX_RELEASES), "release_id")
    held = held.repartition("period", "line").dropDuplicates(["period", "line", "nth"])
    versions = Window.partitionBy("period", "line").orderBy("nth")
    new = ~F.lag("nth").over(versions).eqNullSafe(F.col("nth") - 1)
    gone = F.col("next_release").isNotNull() & ~F.lead("nth").over(versions).eqNullSafe(F.col("nth") + 1)
    added = F.when(new, F.struct("release_id", F.lit(1).alias("change")))
    withdrawn = F.when(gone, F.struct(F.col("next_release").alias("release_id"), F.lit(-1).alias("change")))
    changes = held.select("pay_month", "gross", F.array_compact(F.array(added, withdrawn)).alias("changes"))
    return changes.select("pay_month", "gross", F.inline("changes"))


def payroll_as_known(spark: SparkSession, source: str) -> DataFrame:
    """After each publication, the line count and gross total of every pay month that it changed.

    Lines count in the month that they carry, so late ones change months published before. A month that loses its
    last line has 0 lines and no total.
    """
    store = LineStore(spark, source)
    gross = F.col("change") * F.col("gross")
    steps = line_changes(store).groupBy("release_id", "pay_month").agg(
        F.sum("change").alias("lines"), F.sum(gross).alias("gross"),
        F.sum(F.when(F.col("gross").isNotNull(), F.col("change")).otherwise(0)).alias("amounts"),
    )
    steps = steps.join(store.releases.select("release_id", "published_at"), "release_id")
    # From here on there is at most one row for each publication and pay month.
    order = Window.partitionBy("pay_month").orderBy("published_at", "release_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = steps.select(
        "release_id",
        "published_at",
        "pay_month",
        F.sum("lines").over(so_far).alias("n_lines"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("gross").over(so_far)).cast(DecimalType(25, 2)).alias("gross_brl"),
    )
    same = (F.lag("n_lines", 1, 0).over(order) == F.col("n_lines")) & F.lag("gross_brl").over(order).eqNullSafe(F.col("gross_brl"))
    return known.withColumn("_same", same).where(~F.col("_same")).drop("_same")


PAYROLL_AS_KNOWN_SQL = f"""WITH pubs AS (
  SELECT *, row_number() OVER (ORDER BY published_at, release_id) AS nth FROM releases
  WHERE http_status = 200 AND content_type = 'application/zip'
),
latest AS (
  SELECT p.nth, p.release_id AS pub, p.published_at, max_by(q.release_id, q.nth) AS release_id
  FROM pubs p JOIN pubs q ON q.nth <= p.nth GROUP BY p.nth, p.release_id, p.published_at, q.period
),
lines AS (
  SELECT DISTINCT release_id, ano || CASE WHEN length(mes) = 1 THEN '0' || mes ELSE mes END AS pay_month, {PAYROLL_COLUMNS}
  FROM payroll_lines WHERE cpf IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
),
sums AS (SELECT release_id, pay_month, count(*) AS n, sum({money_sql(GROSS)}) AS gross FROM lines GROUP BY ALL),
months AS (SELECT DISTINCT pay_month FROM sums),
known AS (
  SELECT l.nth, l.pub AS release_id, l.published_at, m.pay_month, coalesce(sum(s.n), 0)::BIGINT AS n_lines, sum(s.gross)::DECIMAL(25,2) AS gross_brl
  FROM latest l CROSS JOIN months m LEFT JOIN sums s ON s.release_id = l.release_id AND s.pay_month = m.pay_month
  GROUP BY ALL
),
stepped AS (
  SELECT *, lag(n_lines, 1, 0) OVER w AS lines_before, lag(gross_brl) OVER w AS gross_before
  FROM known WINDOW w AS (PARTITION BY pay_month ORDER BY nth)
)
SELECT release_id, published_at, pay_month, n_lines, gross_brl FROM stepped
WHERE n_lines <> lines_before OR gross_brl IS DISTINCT FROM gross_before"""
