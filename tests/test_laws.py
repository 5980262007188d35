"""Jobs without exact reference SQL, checked against brute force, stated error bounds or round-trip laws."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from conftest import duck_rows
from monthly_lake.plans import identity, payroll
from monthly_lake.plans.sqlparts import CURRENT_PAYROLL_CTE


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for node, key in pairs:
        find(node)
        by_key[key].append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        least = min(nodes)
        for n in nodes:
            out[n] = (least, len(nodes))
    return out


def test_identity_resolution_equals_union_find(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in identity.identity_resolution(spark, sf001).collect()}
    rows = duck_rows(
        sf001,
        identity._LINES_SQL
        + """
SELECT id_servidor_portal, regexp_replace(cpf, '[^0-9]', '', 'g') || chr(1) || norm FROM named
WHERE cpf IS NOT NULL AND regexp_replace(cpf, '[^0-9]', '', 'g') <> ''""",
    )
    assert got == _union_find_groups(rows)
    assert any(size > 1 for _, size in got.values())


def test_components_of_a_long_chain(spark):
    # A path a-b-c-...: each key links two neighbours, so labels need many rounds to travel.
    names = [f"n{i:03d}" for i in range(40)]
    edges = [(names[i], f"k{i}") for i in range(39)] + [(names[i + 1], f"k{i}") for i in range(39)]
    edges.append(("z1", "solo"))
    df = spark.createDataFrame(list(reversed(edges)), "node string, key string")
    got = {r[0]: r[1] for r in identity.linked_by_key(df).collect()}
    assert got == {**{n: "n000" for n in names}, "z1": "z1"}


def test_gross_quantiles_within_rank_error(spark, sf001):
    got = payroll.gross_quantiles_by_organ(spark, sf001).collect()
    values = defaultdict(list)
    for organ, v in duck_rows(
        sf001,
        f"""WITH {CURRENT_PAYROLL_CTE},
organs AS (SELECT DISTINCT r.period, g.id_servidor_portal, g.codigo_org_lotacao
           FROM register_lines g JOIN cur_rel r USING (release_id) WHERE g.file_name = r.period || '_Cadastro.csv')
SELECT o.codigo_org_lotacao, p.remuneracao_basica_bruta_brl FROM cur_pay p LEFT JOIN organs o
  ON p.period = o.period AND p.id_servidor_portal = o.id_servidor_portal
WHERE p.remuneracao_basica_bruta_brl IS NOT NULL""",
    ):
        values[organ].append(v)
    assert {r.codigo_org_lotacao for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.codigo_org_lotacao])
        n = len(vals)
        assert r.n_values == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (r, q)


def test_distinct_persons_within_five_percent(spark, sf001):
    exact = dict(
        duck_rows(
            sf001,
            f"WITH {CURRENT_PAYROLL_CTE} SELECT period, count(DISTINCT id_servidor_portal) FROM cur_pay GROUP BY period",
        )
    )
    got = payroll.distinct_persons_approx(spark, sf001).collect()
    assert {r.period for r in got} == set(exact)
    for r in got:
        assert abs(r.n_persons_est - exact[r.period]) <= 0.05 * exact[r.period]


def test_cleaning_plans_stay_in_the_jvm(spark, sf001):
    plan = payroll.payroll_totals_by_period(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Python|ArrowEval|BatchEval", plan)
