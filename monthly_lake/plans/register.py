"""Register analytics: persons, links, organs and retirements over each period's current register file.

Person-level windows are partitioned by person or link, whose history is bounded by the number of months.
The list of periods is a small dimension (one row per month) and is joined back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthly_lake.functions.dates import parse_br_date
from monthly_lake.functions.text import digits_only
from monthly_lake.operators.tables import in_partitions, overwrite_partitions, write_partitioned_table
from monthly_lake.plans.current import current_register
from monthly_lake.plans.sqlparts import CURRENT_REGISTER_CTE, REGISTER_COLUMNS, digits_sql
from monthly_lake.session import checkpoint_dir
from monthly_lake.sources.lines import LineStore, current_releases

DATE_COLUMNS = (
    "data_aposentadoria",
    "data_ingresso_cargofuncao",
    "data_nomeacao_cargofuncao",
    "data_ingresso_orgao",
    "data_diploma_ingresso_servico_publico",
)


def period_index(persons: DataFrame) -> DataFrame:
    """(period, prev_period, next_period, idx) over the distinct periods of ``persons``.

    The window runs over the distinct periods only (one row per month), never over the lines. The result
    is derived from the whole register, so its size is checked at run time by adaptive execution, which
    broadcasts it when the measured shuffle output is small and keeps a sort-merge join otherwise; counting
    it up front would scan the register an extra time.
    """
    periods = persons.select("period").distinct().coalesce(1)
    w = Window.orderBy("period")
    return periods.select(
        "period",
        F.lag("period").over(w).alias("prev_period"),
        F.lead("period").over(w).alias("next_period"),
        F.row_number().over(w).alias("idx"),
    )


def register_persons(store: LineStore) -> DataFrame:
    return current_register(store).select("period", "id_servidor_portal").distinct()


def register_entries_exits(spark: SparkSession, source: str) -> DataFrame:
    """Persons per month and how many entered or left since the previous published month."""
    persons = register_persons(LineStore(spark, source))
    idx = period_index(persons)
    shifted = (
        persons.join(idx.select("period", "next_period"), "period")
        .where(F.col("next_period").isNotNull())
        .select(F.col("next_period").alias("period"), "id_servidor_portal", F.lit(True).alias("_was"))
    )
    both = persons.withColumn("_now", F.lit(True)).join(shifted, ["period", "id_servidor_portal"], "full")
    counts = both.groupBy("period").agg(
        F.count("_now").alias("n_persons"),
        F.count(F.when(F.col("_now") & F.col("_was").isNull(), 1)).alias("_entered"),
        F.count(F.when(F.col("_was") & F.col("_now").isNull(), 1)).alias("_left"),
    )
    out = counts.join(idx.select("period", "prev_period"), "period")
    has_prev = F.col("prev_period").isNotNull()
    return out.where(F.col("n_persons") > 0).select(
        "period",
        "n_persons",
        "prev_period",
        F.when(has_prev, F.col("_entered")).alias("entered"),
        F.when(has_prev, F.col("_left")).alias("left"),
    )


_PERSONS_CTE = f"""{CURRENT_REGISTER_CTE},
persons AS (SELECT DISTINCT period, id_servidor_portal FROM cur_reg),
periods AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS prev_period,
         row_number() OVER (ORDER BY period) AS idx
  FROM (SELECT DISTINCT period FROM persons)
)"""

REGISTER_ENTRIES_EXITS_SQL = f"""WITH {_PERSONS_CTE}
SELECT p.period, (SELECT count(*) FROM persons x WHERE x.period = p.period) AS n_persons, p.prev_period,
       CASE WHEN p.prev_period IS NOT NULL THEN (
         SELECT count(*) FROM persons a WHERE a.period = p.period
           AND NOT EXISTS (SELECT 1 FROM persons b WHERE b.period = p.prev_period AND b.id_servidor_portal = a.id_servidor_portal)
       ) END AS entered,
       CASE WHEN p.prev_period IS NOT NULL THEN (
         SELECT count(*) FROM persons a WHERE a.period = p.prev_period
           AND NOT EXISTS (SELECT 1 FROM persons b WHERE b.period = p.period AND b.id_servidor_portal = a.id_servidor_portal)
       ) END AS "left"
FROM periods p"""


def person_presence_span(spark: SparkSession, source: str) -> DataFrame:
    """First and last month of each person in the register, months present and months missing between."""
    persons = register_persons(LineStore(spark, source))
    idx = period_index(persons).select("period", "idx")
    spans = persons.groupBy("id_servidor_portal").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("n_periods"),
    )
    first = idx.select(F.col("period").alias("first_period"), F.col("idx").alias("_i0"))
    last = idx.select(F.col("period").alias("last_period"), F.col("idx").alias("_i1"))
    return (
        spans.join(first, "first_period")
        .join(last, "last_period")
        .select(
            "id_servidor_portal",
            "first_period",
            "last_period",
            "n_periods",
            (F.col("_i1") - F.col("_i0") + 1 - F.col("n_periods")).cast("long").alias("n_gaps"),
        )
    )


PERSON_PRESENCE_SPAN_SQL = f"""WITH {_PERSONS_CTE},
spans AS (
  SELECT id_servidor_portal, min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods
  FROM persons GROUP BY id_servidor_portal
)
SELECT s.id_servidor_portal, s.first_period, s.last_period, s.n_periods,
       (b.idx - a.idx + 1 - s.n_periods)::BIGINT AS n_gaps
FROM spans s JOIN periods a ON a.period = s.first_period JOIN periods b ON b.period = s.last_period"""


def retirements_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Employment links retired in each calendar month, from the register's retirement dates."""
    reg = current_register(LineStore(spark, source))
    dated = reg.select("id_servidor_portal", "matricula", parse_br_date("data_aposentadoria").alias("d")).where(
        F.col("d").isNotNull()
    )
    return dated.groupBy(F.date_format("d", "yyyyMM").alias("retirement_month")).agg(
        F.countDistinct(F.struct("id_servidor_portal", "matricula")).alias("n_links")
    )


RETIREMENTS_BY_MONTH_SQL = f"""WITH {CURRENT_REGISTER_CTE},
d AS (
  SELECT id_servidor_portal, matricula,
         CASE WHEN regexp_full_match(data_aposentadoria, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN TRY_STRPTIME(data_aposentadoria, '%d/%m/%Y')::DATE END AS d
  FROM cur_reg
)
SELECT strftime(d, '%Y%m') AS retirement_month, count(DISTINCT (id_servidor_portal, matricula)) AS n_links
FROM d WHERE d IS NOT NULL GROUP BY 1"""


def retirement_type_mix(spark: SparkSession, source: str) -> DataFrame:
    """Share of employment links by retirement type in each month's register."""
    reg = current_register(LineStore(spark, source))
    links = reg.select("period", "id_servidor_portal", "matricula", "tipo_aposentadoria").distinct()
    link = F.struct("id_servidor_portal", "matricula")
    by_type = links.groupBy("period", "tipo_aposentadoria").agg(F.countDistinct(link).alias("n_links"))
    totals = links.groupBy("period").agg(F.countDistinct(link).alias("_total"))
    return by_type.join(totals, "period").select(
        "period",
        "tipo_aposentadoria",
        "n_links",
        (F.col("n_links").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


RETIREMENT_TYPE_MIX_SQL = f"""WITH {CURRENT_REGISTER_CTE},
t AS (SELECT period, tipo_aposentadoria, count(DISTINCT (id_servidor_portal, matricula)) AS n_links
      FROM cur_reg GROUP BY period, tipo_aposentadoria),
a AS (SELECT period, count(DISTINCT (id_servidor_portal, matricula)) AS total FROM cur_reg GROUP BY period)
SELECT t.period, t.tipo_aposentadoria, t.n_links, t.n_links::DOUBLE / a.total::DOUBLE AS share
FROM t JOIN a USING (period)"""


def organ_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Distinct persons per organ, per superior organ and in total for each month, as one grouping-sets result."""
    reg = current_register(LineStore(spark, source))
    sup, org = "codigo_orgsup_lotacao", "codigo_org_lotacao"
    grouped = reg.groupingSets([["period", sup, org], ["period", sup], ["period"]], "period", sup, org).agg(
        F.countDistinct("id_servidor_portal").alias("n_persons"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "organ").when(F.col("_g") == 1, "superior").otherwise("total")
    return grouped.select("period", level.alias("level"), sup, org, "n_persons")


ORGAN_HIERARCHY_ROLLUP_SQL = f"""WITH {CURRENT_REGISTER_CTE}
SELECT period, 'organ' AS level, codigo_orgsup_lotacao, codigo_org_lotacao, count(DISTINCT id_servidor_portal) AS n_persons
FROM cur_reg GROUP BY period, codigo_orgsup_lotacao, codigo_org_lotacao
UNION ALL
SELECT period, 'superior', codigo_orgsup_lotacao, NULL, count(DISTINCT id_servidor_portal)
FROM cur_reg GROUP BY period, codigo_orgsup_lotacao
UNION ALL
SELECT period, 'total', NULL, NULL, count(DISTINCT id_servidor_portal) FROM cur_reg GROUP BY period"""


def register_cube_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct rows of the latest register counted over every combination of link type, regime and status."""
    reg = current_register(LineStore(spark, source))
    latest = reg.agg(F.max("period").alias("period"))
    rows = reg.join(latest, "period").drop("release_id", "file_name", "file_time").distinct()
    dims = ["tipo_vinculo", "regime_juridico", "situacao_vinculo"]
    return rows.cube(*dims).agg(
        F.grouping_id().cast("int").alias("grouped_mask"), F.count(F.lit(1)).alias("n_rows")
    )


REGISTER_CUBE_COUNTS_SQL = f"""WITH {CURRENT_REGISTER_CTE},
rows AS (SELECT DISTINCT period, {REGISTER_COLUMNS} FROM cur_reg WHERE period = (SELECT max(period) FROM cur_reg))
SELECT tipo_vinculo, regime_juridico, situacao_vinculo,
       (4 * grouping(tipo_vinculo) + 2 * grouping(regime_juridico) + grouping(situacao_vinculo))::INTEGER AS grouped_mask,
       count(*) AS n_rows
FROM rows GROUP BY CUBE (tipo_vinculo, regime_juridico, situacao_vinculo)"""


def multi_link_persons(spark: SparkSession, source: str) -> DataFrame:
    """Persons holding two or more distinct employment numbers in a month's register."""
    reg = current_register(LineStore(spark, source))
    return (
        reg.groupBy("period", "id_servidor_portal")
        .agg(
            F.countDistinct("matricula").alias("n_links"),
            F.countDistinct("codigo_org_lotacao").alias("n_organs"),
        )
        .where(F.col("n_links") >= 2)
    )


MULTI_LINK_PERSONS_SQL = f"""WITH {CURRENT_REGISTER_CTE}
SELECT period, id_servidor_portal, count(DISTINCT matricula) AS n_links, count(DISTINCT codigo_org_lotacao) AS n_organs
FROM cur_reg GROUP BY period, id_servidor_portal HAVING count(DISTINCT matricula) >= 2"""


def masked_cpf_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned taxpayer numbers shared by two or more persons."""
    reg = current_register(LineStore(spark, source)).where(F.col("cpf").isNotNull())
    reg = reg.withColumn("_clean", digits_only("cpf")).where(F.col("_clean") != "")
    return (
        reg.groupBy("_clean")
        .agg(F.countDistinct("id_servidor_portal").alias("n_persons"), F.countDistinct("cpf").alias("n_raw"))
        .where(F.col("n_persons") >= 2)
        .select(F.col("_clean").alias("cpf"), "n_persons", "n_raw")
    )


MASKED_CPF_COLLISIONS_SQL = f"""WITH {CURRENT_REGISTER_CTE},
c AS (SELECT {digits_sql('cpf')} AS clean, cpf, id_servidor_portal FROM cur_reg WHERE cpf IS NOT NULL)
SELECT clean AS cpf, count(DISTINCT id_servidor_portal) AS n_persons, count(DISTINCT cpf) AS n_raw
FROM c WHERE clean <> '' GROUP BY clean HAVING count(DISTINCT id_servidor_portal) >= 2"""


# ---------------------------------------------------------------- link history (slowly changing)

LINK = ("id_servidor_portal", "matricula")
TRACKED = ("codigo_org_lotacao", "codigo_uorg_lotacao", "situacao_vinculo", "jornada_de_trabalho")


def link_states(reg: DataFrame) -> DataFrame:
    """One row per (link, period) with its tracked attributes; links with two sets in one period removed."""
    sets = reg.select("period", *LINK, *TRACKED).distinct()
    ambiguous = sets.groupBy(*LINK, "period").count().where("count > 1").select(*LINK).distinct()
    return sets.join(ambiguous, [sets[c].eqNullSafe(ambiguous[c]) for c in LINK], "left_anti")


def link_versions(states: DataFrame) -> DataFrame:
    """Collapse each link's months into versions: maximal runs of present months with the same attributes."""
    w = Window.partitionBy(*LINK).orderBy("period")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = states.withColumn("_new", F.when(F.lag("period").over(w).isNull() | ~same, 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy(*LINK, "_run", *TRACKED).agg(
        F.min("period").alias("valid_from"), F.max("period").alias("valid_to")
    )
    last = Window.partitionBy(*LINK)
    return versions.select(
        *LINK,
        *TRACKED,
        "valid_from",
        "valid_to",
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def register_link_history(spark: SparkSession, source: str) -> DataFrame:
    """Slowly changing history of each employment link over organ, unit, status and working hours."""
    return link_versions(link_states(current_register(LineStore(spark, source))))


REGISTER_LINK_HISTORY_SQL = f"""WITH {CURRENT_REGISTER_CTE},
sets AS (SELECT DISTINCT period, id_servidor_portal, matricula, codigo_org_lotacao, codigo_uorg_lotacao,
                situacao_vinculo, jornada_de_trabalho FROM cur_reg),
amb AS (SELECT DISTINCT id_servidor_portal, matricula FROM sets
        GROUP BY id_servidor_portal, matricula, period HAVING count(*) > 1),
ok AS (SELECT s.* FROM sets s WHERE NOT EXISTS (
         SELECT 1 FROM amb a WHERE a.id_servidor_portal IS NOT DISTINCT FROM s.id_servidor_portal
                               AND a.matricula IS NOT DISTINCT FROM s.matricula)),
flagged AS (
  SELECT *, CASE WHEN lag(period) OVER w IS NULL
                   OR codigo_org_lotacao IS DISTINCT FROM lag(codigo_org_lotacao) OVER w
                   OR codigo_uorg_lotacao IS DISTINCT FROM lag(codigo_uorg_lotacao) OVER w
                   OR situacao_vinculo IS DISTINCT FROM lag(situacao_vinculo) OVER w
                   OR jornada_de_trabalho IS DISTINCT FROM lag(jornada_de_trabalho) OVER w
                 THEN 1 ELSE 0 END AS new_run
  FROM ok WINDOW w AS (PARTITION BY id_servidor_portal, matricula ORDER BY period)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY id_servidor_portal, matricula ORDER BY period
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
),
v AS (
  SELECT id_servidor_portal, matricula, codigo_org_lotacao, codigo_uorg_lotacao, situacao_vinculo,
         jornada_de_trabalho, min(period) AS valid_from, max(period) AS valid_to
  FROM runs GROUP BY id_servidor_portal, matricula, run, codigo_org_lotacao, codigo_uorg_lotacao,
                     situacao_vinculo, jornada_de_trabalho
)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY id_servidor_portal, matricula) AS is_current FROM v"""


# ---------------------------------------------------------------- value-level readers


def parse_br_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct day/month/year text of the register's five date columns, read as a date or NULL."""
    reg = LineStore(spark, source).register
    values = reg.select(F.explode(F.array(*DATE_COLUMNS)).alias("value")).where(F.col("value").isNotNull())
    return values.distinct().select("value", parse_br_date("value").alias("as_date"))


PARSE_BR_DATES_SQL = " UNION ".join(f"SELECT {c} AS value FROM register_lines WHERE {c} IS NOT NULL" for c in DATE_COLUMNS)
PARSE_BR_DATES_SQL = f"""WITH v AS ({PARSE_BR_DATES_SQL})
SELECT value, CASE WHEN regexp_full_match(value, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN TRY_STRPTIME(value, '%d/%m/%Y')::DATE END AS as_date
FROM v"""


def digits_of_ids(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct masked taxpayer or employee number of the register and its ASCII digits."""
    reg = LineStore(spark, source).register
    values = reg.select(F.explode(F.array("cpf", "matricula")).alias("value")).where(F.col("value").isNotNull())
    return values.distinct().select("value", digits_only("value").alias("digits"))


DIGITS_OF_IDS_SQL = f"""WITH v AS (SELECT cpf AS value FROM register_lines WHERE cpf IS NOT NULL
           UNION SELECT matricula FROM register_lines WHERE matricula IS NOT NULL)
SELECT value, {digits_sql('value')} AS digits FROM v"""


# ---------------------------------------------------------------- link history, stored and kept up month by month

HISTORY_COLUMNS = (*LINK, *TRACKED, "valid_from", "valid_to", "is_current", "closed_in")
# Value of ``closed_in`` in the rows that remember links with two attribute sets in one month.
LEFT_OUT = "left out"

LINK_HISTORY_WITH_CLOSING_MONTH_SQL = f"""SELECT *, lead(valid_from) OVER (
  PARTITION BY id_servidor_portal, matricula ORDER BY valid_from) AS closed_in FROM ({REGISTER_LINK_HISTORY_SQL})"""


def without_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``df`` whose link is not in ``links``, a NULL employee number being a value."""
    listed = links.select(*[F.col(c).alias(f"_{c}") for c in LINK])
    return df.join(listed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINK], "left_anti")


def _left_out_rows(links: DataFrame) -> DataFrame:
    nothing = {c: F.lit(None).cast("string") for c in (*TRACKED, "valid_from", "valid_to")}
    marks = links.distinct().withColumns({**nothing, "is_current": F.lit(False), "closed_in": F.lit(LEFT_OUT)})
    return marks.select(*HISTORY_COLUMNS)


def _ambiguous(sets: DataFrame) -> DataFrame:
    return sets.groupBy("period", *LINK).count().where("count > 1").select(*LINK)


def stored_link_history(spark: SparkSession, table: str) -> DataFrame:
    """The versions in a stored history, each with the month whose lines closed it (NULL while current)."""
    return spark.table(table).where(~F.col("closed_in").eqNullSafe(F.lit(LEFT_OUT))).select(*HISTORY_COLUMNS)


def start_link_history(reg: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Store the history of all months in ``reg`` at once, for ``add_link_history_month`` to continue.

    The table is partitioned by the month that closed a version, so a new month adds a partition of closed versions
    and rewrites only the one of current versions.
    """
    following = Window.partitionBy(*LINK).orderBy("valid_from")
    versions = link_versions(link_states(reg)).withColumn("closed_in", F.lead("valid_from").over(following))
    left_out = _left_out_rows(_ambiguous(reg.select("period", *LINK, *TRACKED).distinct()))
    return write_partitioned_table(versions.unionByName(left_out), table, ("closed_in",), location=location)


def add_link_history_month(spark: SparkSession, table: str, month_rows: DataFrame, period: str) -> None:
    """Apply the register rows of ``period``, a month later than all before it, to the stored history.

    Links with the same attributes as in their current version extend it; others close it and open a new one. A
    link with two attribute sets in the month loses all its versions and never returns. Everything appears in one
    step, so a month that stopped is simply applied again, and a month that is in the history changes nothing.
    """
    stored = spark.table(table).select(*HISTORY_COLUMNS)
    current = stored.where("closed_in IS NULL")
    latest = current.agg(F.max("valid_to")).first()[0]
    if latest is not None and latest >= period:
        return
    closed = stored.where(F.col("closed_in") != LEFT_OUT)
    known = stored.where(F.col("closed_in") == LEFT_OUT)
    sets = without_links(month_rows.select("period", *LINK, *TRACKED).distinct(), known)
    removed = _ambiguous(sets).checkpoint(eager=True)
    opened = without_links(sets, removed).withColumns(
        {"valid_from": F.col("period"), "valid_to": F.col("period"), "is_current": F.lit(True), "closed_in": F.lit(None).cast("string")}
    )
    # Each link has at most two rows here: its current version and the new month.
    both = without_links(current, removed).unionByName(opened.select(*HISTORY_COLUMNS))
    in_order = Window.partitionBy(*LINK).orderBy("valid_from")
    attributes = F.struct(*TRACKED)
    both = both.select(
        "*",
        F.lead("valid_from").over(in_order).isNotNull().alias("_followed"),
        attributes.eqNullSafe(F.lead(attributes).over(in_order)).alias("_goes_on"),
        attributes.eqNullSafe(F.lag(attributes).over(in_order)).alias("_is_more_of_the_same"),
    )
    ends = F.col("_followed") & ~F.col("_goes_on")
    content = both.where(~F.col("_is_more_of_the_same")).withColumns(
        {
            "valid_to": F.when(F.col("_goes_on"), F.lit(period)).otherwise(F.col("valid_to")),
            "is_current": ~ends,
            "closed_in": F.when(ends, F.lit(period)),
        }
    ).select(*HISTORY_COLUMNS)
    changed = [(None,), (period,)]
    if not removed.isEmpty():
        listed = removed.select(*[F.col(c).alias(f"_{c}") for c in LINK])
        same_link = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINK]
        months = [tuple(r) for r in closed.join(listed, same_link, "left_semi").select("closed_in").distinct().collect()]
        changed += [*months, (LEFT_OUT,)]
        kept = without_links(in_partitions(closed, months, ("closed_in",)), removed)
        content = content.unionByName(kept).unionByName(known).unionByName(_left_out_rows(removed))
    overwrite_partitions(spark, table, content, changed, ("closed_in",))


def keep_link_history(
    spark: SparkSession, source: str, table: str, location: str | None = None, one_by_one: int | None = None
) -> DataFrame:
    """Store the link history of all published months; the last ``one_by_one`` months (all by default) are applied
    as they would arrive, one after another."""
    checkpoint_dir(spark)
    store = LineStore(spark, source)
    months = sorted((r.period, r.release_id) for r in current_releases(store.releases).collect())
    first = 0 if one_by_one is None else max(len(months) - one_by_one, 0)
    start_link_history(current_register(store, [release_id for _, release_id in months[:first]]), table, location)
    for period, release_id in months[first:]:
        add_link_history_month(spark, table, current_register(store, [release_id]), period)
    return stored_link_history(spark, table)
