"""Payroll analytics over the current content of each period.

Every job takes the Spark session and a line-store directory. Aggregations run as partial + final hash
aggregates, so a hot organ or period is pre-combined on the map side before any shuffle; per-person windows
are partitioned by person, whose history is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from monthly_lake.plans.current import current_payroll, current_register, paid_persons
from monthly_lake.plans.sqlparts import CURRENT_PAYROLL_CTE
from monthly_lake.session import broadcast_if_small
from monthly_lake.sources.lines import LINEAGE, MAX_RELEASES, LineStore, real_releases
from monthly_lake.specs import CURRENCIES, MEASURES, MONEY_COLUMNS

PERSON = "id_servidor_portal"
GROSS = "remuneracao_basica_bruta_brl"
NET = "remuneracao_apos_deducoes_obrigatorias_brl"


def _dec(c, p: int, s: int = 2):
    return c.cast(DecimalType(p, s))


# ---------------------------------------------------------------- totals


def payroll_totals_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Lines, persons, gross and net pay and the two main deductions per period."""
    pay = current_payroll(LineStore(spark, source), [PERSON, GROSS, NET, "irrf_brl", "pss_rpgs_brl"])
    return pay.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("id_servidor_portal").alias("n_persons"),
        F.sum(GROSS).alias("gross_brl"),
        F.sum(NET).alias("net_brl"),
        F.sum("irrf_brl").alias("irrf_brl"),
        F.sum("pss_rpgs_brl").alias("pss_brl"),
    )


PAYROLL_TOTALS_BY_PERIOD_SQL = f"""WITH {CURRENT_PAYROLL_CTE}
SELECT period, count(*) AS n_lines, count(DISTINCT id_servidor_portal) AS n_persons,
       sum({GROSS})::DECIMAL(25,2) AS gross_brl, sum({NET})::DECIMAL(25,2) AS net_brl,
       sum(irrf_brl)::DECIMAL(25,2) AS irrf_brl, sum(pss_rpgs_brl)::DECIMAL(25,2) AS pss_brl
FROM cur_pay GROUP BY period"""


# ---------------------------------------------------------------- organ attribution


def payroll_with_organ(store: LineStore) -> DataFrame:
    """Current payroll lines, each repeated once per distinct organ of the person's register rows that month.

    Lines without a register row get organ NULL. The register side is first reduced to distinct
    (period, id, organ), so two rows of one person in one organ never double a line.
    """
    pay = current_payroll(store, [PERSON, GROSS])
    organs = current_register(store).select("period", "id_servidor_portal", "codigo_org_lotacao").distinct()
    return pay.join(organs, ["period", "id_servidor_portal"], "left")


def payroll_by_organ(spark: SparkSession, source: str) -> DataFrame:
    """Gross and net pay per month and organ (codigo_org_lotacao), joining payroll to the register.

    All lines of a (month, person) belong to the same organs, so lines are first reduced to one row per
    (month, person) with their count and sums; the join to the register then carries persons, not lines,
    and persons are counted without a distinct aggregation. Lines without a person id stay one row that
    joins no organ and counts no person.
    """
    store = LineStore(spark, source)
    per_person = current_payroll(store, [PERSON, GROSS, NET]).groupBy("period", "id_servidor_portal").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(GROSS).alias("_gross"), F.sum(NET).alias("_net")
    )
    organs = current_register(store).select("period", "id_servidor_portal", "codigo_org_lotacao").distinct()
    joined = per_person.join(organs, ["period", "id_servidor_portal"], "left")
    return joined.groupBy("period", "codigo_org_lotacao").agg(
        F.count("id_servidor_portal").alias("n_persons"),
        F.sum("_lines").alias("n_lines"),
        F.sum("_gross").cast(DecimalType(25, 2)).alias("gross_brl"),
        F.sum("_net").cast(DecimalType(25, 2)).alias("net_brl"),
    )


_ORGANS_CTE = """organs AS (
  SELECT DISTINCT r.period, g.id_servidor_portal, g.codigo_org_lotacao
  FROM register_lines g JOIN cur_rel r USING (release_id)
  WHERE g.file_name = r.period || '_Cadastro.csv'
),
pay_org AS (
  SELECT p.*, o.codigo_org_lotacao
  FROM cur_pay p LEFT JOIN organs o
    ON p.period = o.period AND p.id_servidor_portal = o.id_servidor_portal
)"""

PAYROLL_BY_ORGAN_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
{_ORGANS_CTE}
SELECT period, codigo_org_lotacao, count(DISTINCT id_servidor_portal) AS n_persons, count(*) AS n_lines,
       sum({GROSS})::DECIMAL(25,2) AS gross_brl, sum({NET})::DECIMAL(25,2) AS net_brl
FROM pay_org GROUP BY period, codigo_org_lotacao"""


def gross_quantiles_by_organ(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of gross pay per organ over all months.

    ``percentile_approx`` keeps a bounded quantile sketch per organ and merges sketches across tasks, so a
    hot organ never gathers its values in one task. Relative rank error is ``1 / accuracy``.
    """
    lines = payroll_with_organ(LineStore(spark, source)).where(F.col(GROSS).isNotNull())
    q = F.percentile_approx(GROSS, [0.5, 0.9], accuracy)
    return (
        lines.groupBy("codigo_org_lotacao")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "codigo_org_lotacao",
            "n_values",
            _dec(F.col("_q")[0], 15).alias("p50"),
            _dec(F.col("_q")[1], 15).alias("p90"),
        )
    )


def distinct_persons_approx(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct persons paid per period."""
    pay = current_payroll(LineStore(spark, source), [PERSON])
    return pay.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("id_servidor_portal", rsd).cast("double").alias("n_persons_est"),
    )


# ---------------------------------------------------------------- register vs payroll


def register_payroll_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Persons in a month's payroll but not its register (payroll_only), or the reverse (register_only)."""
    store = LineStore(spark, source)
    pay = paid_persons(store).withColumn("_p", F.lit(True))
    reg = (
        current_register(store)
        .where(F.col("cpf").isNotNull())
        .select("period", "id_servidor_portal")
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    both = pay.join(reg, ["period", "id_servidor_portal"], "full")
    return both.where(F.col("_p").isNull() | F.col("_r").isNull()).select(
        "period",
        "id_servidor_portal",
        F.when(F.col("_r").isNull(), "payroll_only").otherwise("register_only").alias("side"),
    )


REGISTER_PAYROLL_ORPHANS_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
p AS (SELECT DISTINCT period, id_servidor_portal FROM cur_pay WHERE id_servidor_portal IS NOT NULL),
g AS (
  SELECT DISTINCT r.period, x.id_servidor_portal
  FROM register_lines x JOIN cur_rel r USING (release_id)
  WHERE x.file_name = r.period || '_Cadastro.csv' AND x.cpf IS NOT NULL AND x.id_servidor_portal IS NOT NULL
)
SELECT period, id_servidor_portal, 'payroll_only' AS side FROM (SELECT * FROM p EXCEPT SELECT * FROM g)
UNION ALL
SELECT period, id_servidor_portal, 'register_only' AS side FROM (SELECT * FROM g EXCEPT SELECT * FROM p)"""


# ---------------------------------------------------------------- rules


# Items added to, and deductions taken from, gross pay to reach the after-deductions amount.
NET_ADDS = (
    "remuneracao_basica_bruta_brl",
    "abate_teto_brl",
    "gratificacao_natalina_brl",
    "abate_teto_gratificacao_natalina_brl",
    "ferias_brl",
    "outras_remuneracoes_eventuais_brl",
)
NET_SUBTRACTS = (
    "irrf_brl",
    "pss_rpgs_brl",
    "demais_deducoes_brl",
    "pensao_militar_brl",
    "fundo_saude_brl",
    "taxa_ocupacao_imovel_funcional_brl",
)


def deductions_rule_check(spark: SparkSession, source: str) -> DataFrame:
    """Lines whose published net pay differs from gross items minus mandatory deductions."""
    pay = current_payroll(LineStore(spark, source), [PERSON, *NET_ADDS, *NET_SUBTRACTS, NET])
    needed = NET_ADDS + NET_SUBTRACTS + (NET,)
    pay = pay.where(F.least(*[F.col(c).isNotNull() for c in needed]))
    expected = sum((F.col(c) for c in NET_ADDS[1:]), F.col(NET_ADDS[0]))
    expected = expected - sum((F.col(c) for c in NET_SUBTRACTS[1:]), F.col(NET_SUBTRACTS[0]))
    return (
        pay.select("period", "id_servidor_portal", _dec(expected, 20).alias("expected"), F.col(NET).alias("published"))
        .where(F.col("expected") != F.col("published"))
        .withColumn("difference", _dec(F.col("published") - F.col("expected"), 20))
    )


DEDUCTIONS_RULE_CHECK_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
x AS (
  SELECT period, id_servidor_portal,
         ({' + '.join(NET_ADDS)} - {' - '.join(NET_SUBTRACTS)})::DECIMAL(20,2) AS expected,
         {NET} AS published
  FROM cur_pay
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in NET_ADDS + NET_SUBTRACTS + (NET,))}
)
SELECT period, id_servidor_portal, expected, published, (published - expected)::DECIMAL(20,2) AS difference
FROM x WHERE expected <> published"""


def implied_usd_rate_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Reais-per-dollar rate implied by the paired gross amounts of each period."""
    pay = current_payroll(LineStore(spark, source), [GROSS, "remuneracao_basica_bruta_usd"])
    usd = "remuneracao_basica_bruta_usd"
    pairs = pay.where(F.col(GROSS).isNotNull() & F.col(usd).isNotNull() & (F.col(usd) != 0))
    return pairs.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.sum(GROSS).cast("double"), F.sum(usd).cast("double")).alias("rate"),
    )


IMPLIED_USD_RATE_BY_PERIOD_SQL = f"""WITH {CURRENT_PAYROLL_CTE}
SELECT period, count(*) AS n_pairs,
       sum({GROSS})::DOUBLE / sum(remuneracao_basica_bruta_usd)::DOUBLE AS rate
FROM cur_pay
WHERE {GROSS} IS NOT NULL AND remuneracao_basica_bruta_usd IS NOT NULL AND remuneracao_basica_bruta_usd <> 0
GROUP BY period"""


# ---------------------------------------------------------------- rankings and histories


def top_earners_per_period(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` lines with the highest gross pay in each month.

    The rank filter lets Spark insert a partial per-task top-k (WindowGroupLimit) before the shuffle, so each
    task ships at most ``k`` rows per period instead of the whole month.
    """
    pay = current_payroll(LineStore(spark, source), [PERSON, "ano", "mes", GROSS]).where(F.col(GROSS).isNotNull())
    w = Window.partitionBy("period").orderBy(
        F.col(GROSS).desc(),
        F.col("id_servidor_portal").asc_nulls_first(),
        F.col("ano").asc_nulls_first(),
        F.col("mes").asc_nulls_first(),
    )
    return (
        pay.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("period", "rank", "id_servidor_portal", F.col(GROSS).alias("gross_brl"))
    )


TOP_EARNERS_PER_PERIOD_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
ranked AS (
  SELECT period, id_servidor_portal, {GROSS} AS gross_brl,
         row_number() OVER (PARTITION BY period ORDER BY {GROSS} DESC, id_servidor_portal ASC NULLS FIRST,
                            ano ASC NULLS FIRST, mes ASC NULLS FIRST) AS rank
  FROM cur_pay WHERE {GROSS} IS NOT NULL
)
SELECT period, rank::INTEGER AS rank, id_servidor_portal, gross_brl FROM ranked WHERE rank <= 10"""


def gross_per_person_month(store: LineStore) -> DataFrame:
    """Gross pay per (period, person): the sum of the person's line amounts, NULL when all are NULL."""
    pay = current_payroll(store, [PERSON, GROSS]).where(F.col("id_servidor_portal").isNotNull())
    return pay.groupBy("period", "id_servidor_portal").agg(F.sum(GROSS).alias("gross"))


_GROSS_CTE = f"""g AS (
  SELECT period, id_servidor_portal, sum({GROSS})::DECIMAL(25,2) AS gross
  FROM cur_pay WHERE id_servidor_portal IS NOT NULL GROUP BY period, id_servidor_portal
)"""


def pay_change_month_over_month(spark: SparkSession, source: str) -> DataFrame:
    """Each person's monthly gross next to their previous month with pay, and the change."""
    g = gross_per_person_month(LineStore(spark, source))
    w = Window.partitionBy("id_servidor_portal").orderBy("period")
    return (
        g.withColumn("prev_period", F.lag("period").over(w))
        .withColumn("prev_gross", F.lag("gross").over(w))
        .withColumn("change", F.col("gross") - F.col("prev_gross"))
        .select("period", "id_servidor_portal", "gross", "prev_period", "prev_gross", "change")
    )


PAY_CHANGE_MONTH_OVER_MONTH_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
{_GROSS_CTE},
l AS (
  SELECT period, id_servidor_portal, gross,
         lag(period) OVER (PARTITION BY id_servidor_portal ORDER BY period) AS prev_period,
         lag(gross) OVER (PARTITION BY id_servidor_portal ORDER BY period) AS prev_gross
  FROM g
)
SELECT period, id_servidor_portal, gross, prev_period, prev_gross, (gross - prev_gross)::DECIMAL(26,2) AS change
FROM l"""


def year_to_date_gross(spark: SparkSession, source: str) -> DataFrame:
    """Running total of each person's gross pay within each calendar year."""
    g = gross_per_person_month(LineStore(spark, source)).withColumn("_year", F.substring("period", 1, 4))
    w = (
        Window.partitionBy("id_servidor_portal", "_year")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ytd = F.coalesce(F.sum("gross").over(w), F.lit(0).cast(DecimalType(25, 2)))
    return g.select("period", "id_servidor_portal", _dec(ytd, 25).alias("ytd_gross"))


YEAR_TO_DATE_GROSS_SQL = f"""WITH {CURRENT_PAYROLL_CTE},
{_GROSS_CTE}
SELECT period, id_servidor_portal,
       coalesce(sum(gross) OVER (PARTITION BY id_servidor_portal, substr(period, 1, 4) ORDER BY period
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DECIMAL(25,2) AS ytd_gross
FROM g"""


def ceiling_cut_summary(spark: SparkSession, source: str) -> DataFrame:
    """Persons cut by the pay ceiling per month and the total cut (a negative amount)."""
    pay = current_payroll(LineStore(spark, source), [PERSON, "abate_teto_brl", "abate_teto_gratificacao_natalina_brl"])
    a, b = "abate_teto_brl", "abate_teto_gratificacao_natalina_brl"
    is_cut = (F.col(a) < 0) | (F.col(b) < 0)
    cut_id = F.when(is_cut, F.col("id_servidor_portal"))
    return (
        pay.groupBy("period")
        .agg(
            F.countDistinct(cut_id).alias("n_persons"),
            F.max(F.when(is_cut, 1)).alias("_any"),
            F.sum(a).alias("_a"),
            F.sum(b).alias("_b"),
        )
        .where(F.col("_any") == 1)
        .select(
            "period",
            "n_persons",
            _dec(F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0)), 25).alias("cut_brl"),
        )
    )


CEILING_CUT_SUMMARY_SQL = f"""WITH {CURRENT_PAYROLL_CTE}
SELECT period,
       count(DISTINCT CASE WHEN abate_teto_brl < 0 OR abate_teto_gratificacao_natalina_brl < 0
                           THEN id_servidor_portal END) AS n_persons,
       (coalesce(sum(abate_teto_brl), 0) + coalesce(sum(abate_teto_gratificacao_natalina_brl), 0))::DECIMAL(25,2) AS cut_brl
FROM cur_pay GROUP BY period
HAVING max(CASE WHEN abate_teto_brl < 0 OR abate_teto_gratificacao_natalina_brl < 0 THEN 1 END) = 1"""


def unpivot_payroll_measures(spark: SparkSession, source: str) -> DataFrame:
    """The 34 money columns in long form, one row per non-zero amount."""
    pay = current_payroll(LineStore(spark, source))
    ids = ["period", "id_servidor_portal", "ano", "mes"]
    long = pay.unpivot(ids, list(MONEY_COLUMNS), "_column", "amount")
    return long.where(F.col("amount").isNotNull() & (F.col("amount") != 0)).select(
        *ids,
        F.regexp_extract("_column", "^(.*)_(brl|usd)$", 1).alias("measure"),
        F.regexp_extract("_column", "^(.*)_(brl|usd)$", 2).alias("currency"),
        "amount",
    )


UNPIVOT_PAYROLL_MEASURES_SQL = (
    f"WITH {CURRENT_PAYROLL_CTE}\n"
    + "\nUNION ALL\n".join(
        f"SELECT period, id_servidor_portal, ano, mes, '{m}' AS measure, '{c}' AS currency, {m}_{c} AS amount "
        f"FROM cur_pay WHERE {m}_{c} IS NOT NULL AND {m}_{c} <> 0"
        for m in MEASURES
        for c in CURRENCIES
    )
)


# ---------------------------------------------------------------- republication differences


def consecutive_revisions(releases: DataFrame) -> DataFrame:
    """(period, from_release_id, to_release_id) for each real archive and the next real revision of its month."""
    w = Window.partitionBy("period").orderBy("revision", "published_at")
    pairs = (
        real_releases(releases)
        .select("period", F.col("release_id").alias("from_release_id"), F.lead("release_id").over(w).alias("to_release_id"))
        .where(F.col("to_release_id").isNotNull())
    )
    return broadcast_if_small(pairs, MAX_RELEASES)


def revision_diff(spark: SparkSession, source: str) -> DataFrame:
    """Persons added, removed or with changed payroll lines between consecutive publications of a month.

    A person's lines in a publication are its set of distinct lines (lineage ignored). Lines are compared
    whole with set difference (NULLs equal), so no fingerprint can hide a change.
    """
    store = LineStore(spark, source)
    pay = store.payroll.where(F.col("id_servidor_portal").isNotNull())
    data_cols = [c for c in pay.columns if c not in LINEAGE]
    pairs = consecutive_revisions(store.releases)
    keys = ["period", "from_release_id", "to_release_id"]
    earlier = pay.join(pairs, pay.release_id == pairs.from_release_id).select(*keys, *data_cols).distinct()
    later = pay.join(pairs, pay.release_id == pairs.to_release_id).select(*keys, *data_cols).distinct()
    person = [*keys, "id_servidor_portal"]
    differing = earlier.subtract(later).unionByName(later.subtract(earlier)).select(*person).distinct()
    in_earlier = earlier.select(*person).distinct().withColumn("_e", F.lit(True))
    in_later = later.select(*person).distinct().withColumn("_l", F.lit(True))
    tagged = differing.join(in_earlier, person, "left").join(in_later, person, "left")
    change = F.when(F.col("_e").isNull(), "added").when(F.col("_l").isNull(), "removed").otherwise("changed")
    return tagged.select(*keys, "id_servidor_portal", change.alias("change"))


_PAYROLL_DATA = "ano, mes, id_servidor_portal, cpf, nome, " + ", ".join(MONEY_COLUMNS)

REVISION_DIFF_SQL = f"""WITH pairs AS (
  SELECT * FROM (
    SELECT period, release_id AS from_release_id,
           lead(release_id) OVER (PARTITION BY period ORDER BY revision, published_at) AS to_release_id
    FROM releases WHERE http_status = 200 AND content_type = 'application/zip'
  ) WHERE to_release_id IS NOT NULL
),
e AS (SELECT DISTINCT period, from_release_id, to_release_id, {_PAYROLL_DATA}
      FROM payroll_lines p JOIN pairs ON p.release_id = pairs.from_release_id WHERE id_servidor_portal IS NOT NULL),
l AS (SELECT DISTINCT period, from_release_id, to_release_id, {_PAYROLL_DATA}
      FROM payroll_lines p JOIN pairs ON p.release_id = pairs.to_release_id WHERE id_servidor_portal IS NOT NULL),
d AS (SELECT DISTINCT period, from_release_id, to_release_id, id_servidor_portal
      FROM ((SELECT * FROM e EXCEPT SELECT * FROM l) UNION ALL (SELECT * FROM l EXCEPT SELECT * FROM e)))
SELECT d.period, d.from_release_id, d.to_release_id, d.id_servidor_portal,
       CASE WHEN NOT EXISTS (SELECT 1 FROM e WHERE e.to_release_id = d.to_release_id AND e.id_servidor_portal = d.id_servidor_portal) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.to_release_id = d.to_release_id AND l.id_servidor_portal = d.id_servidor_portal) THEN 'removed'
            ELSE 'changed' END AS change
FROM d"""
