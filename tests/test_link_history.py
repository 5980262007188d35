"""The link history kept month by month equals the one built from all months at once."""

from __future__ import annotations

import os
import uuid

import pytest

from conftest import assert_same_rows, duck_rows
from monthly_lake.plans import register


@pytest.fixture()
def table(spark):
    name = f"h_{uuid.uuid4().hex[:8]}"
    location = os.path.join(spark.conf.get("spark.checkpoint.dir"), name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return f"{name}.link_history"


@pytest.mark.parametrize("which,one_by_one", [("odd", None), ("sf0001", 3)])
def test_monthly_history_equals_reference_sql(spark, request, table, which, one_by_one):
    source = request.getfixturevalue(which)
    got = register.keep_link_history(spark, source, table, one_by_one=one_by_one)
    assert_same_rows(got, duck_rows(source, register.LINK_HISTORY_WITH_CLOSING_MONTH_SQL))


def test_changed_absent_and_ambiguous_links(spark, table):
    # Made-up links: a changes unit, b is absent for a month, c has two units in one month, d has no number.
    months = {
        "202301": [("a", "1", "u1"), ("b", "1", "u1"), ("c", "1", "u1"), ("d", None, "u1")],
        "202302": [("a", "1", "u2"), ("c", "1", "u2"), ("d", None, "u1")],
        "202303": [("a", "1", "u2"), ("b", "1", "u1"), ("c", "1", "u1"), ("c", "1", "u3"), ("d", None, "u2")],
        "202304": [("c", "1", "u1")],
    }
    schema = "period string, id_servidor_portal string, matricula string, codigo_uorg_lotacao string, " + ", ".join(
        f"{c} string" for c in register.TRACKED if c != "codigo_uorg_lotacao"
    )
    frames = {p: spark.createDataFrame([(p, *r, "x", "x", "x") for r in rows], schema) for p, rows in months.items()}
    register.start_link_history(frames["202301"].limit(0), table)
    for period, rows in frames.items():
        for _ in range(2):  # applying a month again changes nothing
            register.add_link_history_month(spark, table, rows, period)
    got = register.stored_link_history(spark, table).select(
        "id_servidor_portal", "codigo_uorg_lotacao", "valid_from", "valid_to", "is_current", "closed_in"
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "u1", "202301", "202301", False, "202302"),
        ("a", "u2", "202302", "202303", True, None),
        ("b", "u1", "202301", "202303", True, None),
        ("d", "u1", "202301", "202302", False, "202303"),
        ("d", "u2", "202303", "202303", True, None),
    ]
