"""Person identity: name variants and transitive grouping of person ids.

Ids are linked when some line of each carries the same (cleaned cpf, normalized name). Groups are the
connected components of that relation, found in a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthly_lake.functions.text import digits_only, normalize_name
from monthly_lake.operators.graph import connected_components
from monthly_lake.plans.sqlparts import CURRENT_RELEASES_CTE
from monthly_lake.sources.lines import LineStore, current_lines

LINE_TABLES = ("register_lines", "remark_lines", "payroll_lines")


def current_named_lines(store: LineStore) -> DataFrame:
    """(id, nome, cpf) of every current line of the three line tables, id and nome present."""
    parts = [
        current_lines(store.table(t), store.releases, distinct=False).select("id_servidor_portal", "nome", "cpf")
        for t in LINE_TABLES
    ]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return lines.where(F.col("id_servidor_portal").isNotNull() & F.col("nome").isNotNull())


def name_variants_per_person(spark: SparkSession, source: str) -> DataFrame:
    """Persons whose name is written in more than one way, with one canonical normalized name each.

    The canonical name is the normalized form on most lines, ties to the least by code point.
    """
    lines = current_named_lines(LineStore(spark, source)).withColumn("_norm", normalize_name("nome"))
    per_norm = lines.groupBy("id_servidor_portal", "_norm").agg(F.count(F.lit(1)).alias("_n"))
    raw = lines.groupBy("id_servidor_portal").agg(F.countDistinct("nome").alias("n_raw"))
    best = per_norm.groupBy("id_servidor_portal").agg(
        F.count(F.lit(1)).alias("n_normalized"),
        F.min_by("_norm", F.struct((-F.col("_n")).alias("a"), F.col("_norm").alias("b"))).alias("canonical"),
    )
    return raw.where(F.col("n_raw") > 1).join(best, "id_servidor_portal").select(
        "id_servidor_portal", "n_raw", "n_normalized", "canonical"
    )


_LINES_SQL = f"""WITH {CURRENT_RELEASES_CTE},
lines AS (
  SELECT id_servidor_portal, nome, cpf FROM register_lines JOIN cur_rel USING (release_id)
  UNION ALL SELECT id_servidor_portal, nome, cpf FROM remark_lines JOIN cur_rel USING (release_id)
  UNION ALL SELECT id_servidor_portal, nome, cpf FROM payroll_lines JOIN cur_rel USING (release_id)
),
named AS (
  SELECT *, trim(regexp_replace(upper(nome), '[\\s\\x{{00A0}}]+', ' ', 'g')) AS norm
  FROM lines WHERE id_servidor_portal IS NOT NULL AND nome IS NOT NULL
)"""

NAME_VARIANTS_PER_PERSON_SQL = f"""{_LINES_SQL},
c AS (SELECT id_servidor_portal, norm, count(*) AS n FROM named GROUP BY ALL),
best AS (SELECT id_servidor_portal, count(*) AS n_normalized, arg_min(norm, (-n, norm)) AS canonical
         FROM c GROUP BY id_servidor_portal),
raw AS (SELECT id_servidor_portal, count(DISTINCT nome) AS n_raw FROM named GROUP BY id_servidor_portal)
SELECT id_servidor_portal, n_raw, n_normalized, canonical FROM raw JOIN best USING (id_servidor_portal) WHERE n_raw > 1"""


def linked_by_key(members: DataFrame) -> DataFrame:
    """``node, component`` of nodes that share a key with one another, directly or over others, from ``node, key`` rows.

    Each node is linked to the least one of its key, so a key that very many share has no more links than nodes.
    """
    members = members.select("node", "key").distinct()
    least = members.groupBy("key").agg(F.min("node").alias("least"))
    return connected_components(members.join(least, "key"), "node", "least")


def identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Group person ids linked transitively through a shared (cleaned cpf, normalized name)."""
    lines = current_named_lines(LineStore(spark, source)).where(F.col("cpf").isNotNull())
    lines = lines.withColumn("_clean", digits_only("cpf")).where(F.col("_clean") != "")
    edges = lines.select(
        F.col("id_servidor_portal").alias("node"),
        F.concat_ws("\u0001", "_clean", normalize_name("nome")).alias("key"),
    )
    groups = linked_by_key(edges).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(
        F.col("node").alias("id_servidor_portal"), "group_id", "group_size"
    )
