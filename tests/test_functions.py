"""Column functions and statistics on edge values built by the tests."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from monthly_lake.functions.money import parse_decimal_comma
from monthly_lake.functions.text import digits_only, fold_text, normalize_name
from monthly_lake.plans import loads
from monthly_lake.sources.csv_scan import csv_glob_scan
from monthly_lake.sources.landing import header_line
from monthly_lake.specs import REGISTER, REMARKS

AMOUNTS = [
    ("1234,56", Decimal("1234.56")),
    ("-0,50", Decimal("-0.50")),
    ("7", Decimal("7.00")),
    ("0,005", Decimal("0.01")),
    ("-0,005", Decimal("-0.01")),
    (" 12,5 ", Decimal("12.50")),
    ("1e3", Decimal("1000.00")),
    ("1.234", Decimal("1.23")),
    ("9999999999999,99", Decimal("9999999999999.99")),
    ("10000000000000,00", None),
    ("1.234,56", None),
    ("abc", None),
    ("", None),
    (None, None),
]


def test_parse_decimal_comma(spark):
    df = spark.createDataFrame([(v,) for v, _ in AMOUNTS], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert got == [want for _, want in AMOUNTS]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15) + 1, max_value=10**15 - 1), min_size=1, max_size=20))
def test_formatted_amounts_read_back(spark, cents):
    text = [f"{'-' if c < 0 else ''}{abs(c) // 100},{abs(c) % 100:02d}" for c in cents]
    df = spark.createDataFrame([(t,) for t in text], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert got == [Decimal(c).scaleb(-2) for c in cents]


def test_digits_only(spark):
    # Made-up identifiers: masks, Arabic-Indic digits and a no-break space.
    values = ["***.012.345-**", "123.456.789-01", "***", " ", "١٢3", "12 34", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(digits_only("v").alias("d"))
    assert [r.d for r in once.collect()] == ["012345", "12345678901", "", "", "3", "1234", None]
    twice = once.select(digits_only("d").alias("d"))
    assert [r.d for r in twice.collect()] == [r.d for r in once.collect()]


def test_text_folding_and_names(spark):
    # Made-up remark text and name.
    df = spark.createDataFrame([("Decisão\n  JUDICIAL",), ("  josé  da  silva ",)], "v string")
    assert [r[0] for r in df.select(fold_text("v")).collect()] == ["decisao judicial", " jose da silva "]
    assert [r[0] for r in df.select(normalize_name("v")).collect()] == ["DECISÃO JUDICIAL", "JOSÉ DA SILVA"]


@pytest.fixture()
def scratch(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"f-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_trailer_line_and_unmapped_header(spark, scratch):
    # A made-up remarks file with an extra column and a one-field trailer line.
    header = header_line(REMARKS.raw_header) + ";EXTRA\n"
    body = "2023;01;1;ANA;***.111.222-**;obs;x\nTOTAL 1 LINHA\n"
    _write(os.path.join(scratch, "2023/01/202301_Observacoes.csv"), header + body)
    rows = loads.cleaned_scan(spark, scratch, REMARKS).collect()
    assert len(rows) == 1 and rows[0]["EXTRA"] == "x" and rows[0].cpf == "111222"


def test_file_name_with_space_is_uri_escaped(spark, scratch):
    # A made-up register line in a file whose name holds a space.
    line = ";".join(["1", "N", "***.111.222-**", "1****"] + ["x"] * 23) + "\n"
    _write(os.path.join(scratch, "2024/08/202408_a b_Cadastro.csv"), header_line(REGISTER.raw_header) + "\n" + line)
    row = loads.cleaned_scan(spark, scratch, REGISTER).first()
    assert row.nome_arquivo == "202408_a%20b_Cadastro.csv"
    assert (row.ano, row.mes) == ("2024", "08")


def test_glob_without_match_fails(spark, scratch):
    with pytest.raises(Exception):
        csv_glob_scan(spark, scratch, "Nada.csv").collect()
