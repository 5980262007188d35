"""Replaying the log of landing events, with small payroll files that are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from monthly_lake.operators.tables import differing_rows
from monthly_lake.sources.landing import header_line
from monthly_lake.specs import PAYROLL

PATH, OTHER, REMARKS_PATH = "2023/01/202301_Remuneracao.csv", "2023/02/202302 b_Remuneracao.csv", "2023/01/202301_Observacoes.csv"


def payroll_file(*names: str) -> str:
    place = {"ANO": "2023", "MES": "01", "CPF": "***.1.***"}
    lines = [";".join(place.get(c, name if c == "NOME" else "1") for c in PAYROLL.raw_header) for name in names]
    return "\n".join([header_line(PAYROLL.raw_header), *lines]) + "\n"


def test_differing_rows_count_repeats_and_match_nulls(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    other = spark.createDataFrame([(None, 1), ("x", 2), ("x", 2)], "b string, a int")
    assert sorted(map(tuple, differing_rows(one, other).collect())) == [(1, None, 1), (2, "x", -1)]
