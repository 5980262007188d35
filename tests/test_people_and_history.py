"""Jobs across register, payroll and remarks on a small line store with known answers; all its rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import uuid
from decimal import Decimal

import numpy as np
import pytest
from monthly_lake.plans.known import payroll_as_known
from monthly_lake.plans.pay_changes import payroll_change_breakdown
from monthly_lake.sources.lines import LineStore
from monthly_lake.specs import LINE_TABLE, SPECS

# Release id, period, revision, day of publication and what the server answered.
RELEASES = [
    (1, "202301", 1, 1, "application/zip"), (2, "202302", 1, 2, "application/zip"), (3, "202302", 2, 3, "text/html"),
    (4, "202301", 2, 4, "application/zip"), (5, "202302", 3, 5, "application/zip"),
]


@pytest.fixture()
def write_store(spark):
    """Writes a line store from (release, file name, {column: value}) of each family."""

    def write(lines: dict[str, list[tuple[int, str, dict]]]) -> str:
        root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"store-{uuid.uuid4().hex[:8]}")
        rows = [(i, p, f"{p}_x", r, dt.datetime(2023, 5, day), 200, kind) for i, p, r, day, kind in RELEASES]
        schema = "release_id long, period string, archive_name string, revision int, published_at timestamp_ntz, http_status int, content_type string"
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/releases.parquet")
        for spec in SPECS:
            schema = "release_id long, file_name string, file_time timestamp_ntz, " + ", ".join(f"{c} string" for c in spec.columns)
            rows = [
                (release, name, dt.datetime(2023, 5, release), *[values.get(c, "***.1.***" if c == "cpf" else None) for c in spec.columns])
                for release, name, values in lines.get(spec.family, [])
            ]
            spark.createDataFrame(rows, schema).write.parquet(f"{root}/{LINE_TABLE[spec.family]}.parquet")
        return root

    return write


def pay(person, gross, month="01", **more):
    return {"id_servidor_portal": person, "remuneracao_basica_bruta_brl": gross, "ano": "2023", "mes": month, **more}


def test_totals_as_known_after_each_publication(spark, write_store):
    lines = {
        1: [pay("a", "10,00"), pay("a", "10,00"), pay("b", "1,00"), pay("c", None, "02")],
        2: [pay("a", "20,00", "2"), pay("b", "5,00", "01"), pay("x", "1,00", None)],
        4: [pay("a", "10,00"), pay("b", "2,00")],  # a correction; the line of February is gone
        5: [pay("a", "20,00", "2"), pay("b", "5,00", "01")],  # nothing has changed
    }
    source = write_store({"payroll": [(release, "p", row) for release, rows in lines.items() for row in rows]})
    found = payroll_as_known(spark, source).drop("published_at").collect()
    assert sorted(map(tuple, found)) == [
        (1, "202301", 2, Decimal("11.00")),
        (1, "202302", 1, None),
        (2, "202301", 3, Decimal("16.00")),
        (2, "202302", 2, Decimal("20.00")),
        (4, "202301", 3, Decimal("17.00")),
        (4, "202302", 1, Decimal("20.00")),
    ]


def test_parts_of_a_change_in_an_organs_payroll(spark, write_store):
    def member(person, organ):
        return {"id_servidor_portal": person, "codigo_org_lotacao": organ}

    source = write_store({
        "register": [
            *[(4, "202301_Cadastro.csv", member(*m)) for m in ["aX", "aY", "bX", "cX", ("d", None)]],
            *[(5, "202302_Cadastro.csv", member(*m)) for m in ["aX", "bY", "eX", "eX"]],
        ],
        "payroll": [
            *[(4, "p", pay(*p)) for p in [("a", "10,00"), ("b", "20,00"), ("c", "5,00"), ("d", "1,00"), (None, "7,00")]],
            *[(5, "p", pay(*p, "02")) for p in [("a", "12,00"), ("b", "21,00"), ("d", "?"), ("e", "3,00")]],
        ],
    })
    # For each organ: before, joined, moved in, changed, moved out, left and now.
    found = {r.codigo_org_lotacao: [int(x) for x in r[3:]] for r in payroll_change_breakdown(spark, source).collect()}
    assert found == {"X": [35, 3, 0, 2, -20, -5, 15], "Y": [10, 0, 21, 0, -10, 0, 21], None: [1, 0, 0, -1, 0, 0, 0]}
