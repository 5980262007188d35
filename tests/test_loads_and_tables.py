"""Loads, table layout, merges and landing on small files built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthly_lake.operators.tables import (
    key_range_read,
    partition_read,
    replace_rows_by_file,
    write_partitioned_table,
)
from monthly_lake.plans import loads
from monthly_lake.sources.csv_scan import (
    FILE_COL,
    csv_glob_scan,
    csv_infer_scan,
    file_layouts,
    files_with_line_breaks,
    landed_family_files,
    scan_family,
    with_source_file,
)
from monthly_lake.sources.landing import csv_line, header_line, land_text_entries, write_text_files
from monthly_lake.specs import PAYROLL, REGISTER, REMARKS


@pytest.fixture()
def scratch(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"t-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _land_with_spark(spark, root, spec, family, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["path"] + spec.columns))
    out = df.select("path", csv_line(spec.columns).alias("line"), F.lit(family).alias("family"))
    return write_text_files(out, root, header_col="family", headers={family: header_line(spec.raw_header)}).collect()


def test_remarks_round_trip_odd_values(spark, scratch):
    # Made-up remarks: separators, quotes, line breaks, padding, a NULL cpf and a blank one.
    odd = [
        ("2023/01/202301_Observacoes.csv", "2023", "01", "1", "ANA", "***.123.456-**", 'Decisão; "judicial"\nlinha 2'),
        ("2023/01/202301_Observacoes.csv", "2023", "1", "2", " BIA ", None, "sem cpf"),
        ("2023/01/202301_Observacoes.csv", "2022", "12", "3", "CAIO", "   ", "  espaços  "),
        ("2023/02/202302_Observacoes.csv", "2023", "02", "4", "DANI", "***.***.***-**", "fim\r\ncom CRLF"),
    ]
    statuses = _land_with_spark(spark, scratch, REMARKS, "remarks", odd)
    assert sorted(s.n_lines for s in statuses) == [1, 3]
    scanned = csv_glob_scan(spark, scratch, REMARKS.suffix, multiline=True).collect()
    assert sorted(tuple(r) for r in scanned) == sorted(tuple(r[1:]) for r in odd)
    db = f"t_{uuid.uuid4().hex[:8]}"
    table = loads.load_remarks(spark, scratch, db, location=os.path.join(scratch, "wh"))
    got = sorted((r.id_servidor_portal, r.cpf, r.ano, r.mes, r.nome_arquivo) for r in table.collect())
    assert got == [
        ("1", "123456", "2023", "01", "202301_Observacoes.csv"),
        ("3", "", "2022", "12", "202301_Observacoes.csv"),
        ("4", "", "2023", "02", "202302_Observacoes.csv"),
    ]


def test_payroll_headers_with_control_character_and_amounts(spark, scratch):
    # Made-up payroll line: amounts with padding, a thousands separator, an overflow and a plain integer.
    values = ["2023", "01", "9", "***.000.111-**", "EVA", " 3935,63 ", "3.738,07", "10000000000000,00", "7"]
    values += ["0,005"] * (len(PAYROLL.raw_header) - len(values))
    _write(os.path.join(scratch, "2023/01/202301_Remuneracao.csv"),
           header_line(PAYROLL.raw_header) + "\n" + ";".join(values) + "\n")
    raw = csv_glob_scan(spark, scratch, PAYROLL.suffix)
    assert raw.columns == PAYROLL.raw_header
    row = loads.clean_dataset(with_source_file(raw), PAYROLL).first()
    assert str(row.remuneracao_basica_bruta_brl) == "3935.63"
    assert row.remuneracao_basica_bruta_usd is None and row.abate_teto_brl is None
    assert str(row.abate_teto_usd) == "7.00" and str(row.total_verbas_indenizatorias_usd) == "0.01"
    assert row.verbas_indenizatorias_desligamento_voluntario_brl is not None
    assert row.cpf == "000111"
    inferred = csv_infer_scan(spark, scratch, PAYROLL.suffix)
    assert dict(inferred.dtypes)["MES"] == "int" and dict(inferred.dtypes)["CPF"] == "string"


def test_swapped_columns_fail_the_scan(spark, scratch):
    # Made-up remarks files of two months, the second with its first two columns swapped.
    _write(os.path.join(scratch, "2023/01/202301_Observacoes.csv"), "ANO;MES;Id_SERVIDOR_PORTAL;NOME;CPF;OBSERVACAO\n2023;01;1;A;x;y\n")
    _write(os.path.join(scratch, "2023/02/202302_Observacoes.csv"), "MES;ANO;Id_SERVIDOR_PORTAL;NOME;CPF;OBSERVACAO\n02;2023;2;B;x;y\n")
    with pytest.raises(Exception):
        csv_glob_scan(spark, scratch, REMARKS.suffix).collect()


def test_loads_bind_values_by_each_files_own_header(spark, scratch):
    # Made-up remarks files: usual columns, reversed ones, one column less and one more, an empty file.
    _write(os.path.join(scratch, "2023/01/202301_Observacoes.csv"), "ANO;MES;Id_SERVIDOR_PORTAL;NOME;CPF;OBSERVACAO\n2023;01;1;A;***.1;x\n")
    _write(os.path.join(scratch, "2023/02/202302_Observacoes.csv"), 'OBSERVACAO;CPF;NOME;Id_SERVIDOR_PORTAL;MES;ANO\n"y\n;z";***.2;B;2;02;2023\n')
    _write(os.path.join(scratch, "2023/03/202303_Observacoes.csv"), "\ufeffANO;MES;Id_SERVIDOR_PORTAL;CPF;OBSERVACAO;NOVA\r\n2023;03;3000000000;***.3;w;n\r\n")
    _write(os.path.join(scratch, "2023/04/202304_Observacoes.csv"), "")
    names = ["ano", "mes", "id_servidor_portal", "nome", "cpf", "observacao", "NOVA", "nome_arquivo"]
    expected = [
        ("2023", "01", "1", "A", "1", "x", None, "202301_Observacoes.csv"),
        ("2023", "02", "2", "B", "2", "y\n;z", None, "202302_Observacoes.csv"),
        ("2023", "03", "3000000000", None, "3", "w", "n", "202303_Observacoes.csv"),
    ]
    assert sorted(tuple(r) for r in loads.cleaned_scan(spark, scratch, REMARKS).select(*names).collect()) == expected
    typed = loads.cleaned_scan(spark, scratch, REMARKS, infer_schema=True)
    assert dict(typed.dtypes) | {"ano": "int", "mes": "int", "id_servidor_portal": "bigint", "nome": "string"} == dict(typed.dtypes)
    assert sorted(r.id_servidor_portal for r in typed.collect()) == [1, 2, 3_000_000_000]
    _write(os.path.join(scratch, "2023/05/202305_Observacoes.csv"), "ANO;MES;cpf\n2023;05;***.4\n")
    with pytest.raises(ValueError, match="without the column CPF.*202305"):
        loads.cleaned_scan(spark, scratch, REMARKS)


def test_whole_numbers_above_32_bits_are_inferred(spark, scratch):
    # A made-up file with an id that needs 64 bits.
    _write(os.path.join(scratch, "2023/01/202301_Observacoes.csv"), "ANO;Id_SERVIDOR_PORTAL\n2023;3000000000\n2023;7\n")
    assert [tuple(r) for r in csv_infer_scan(spark, scratch, REMARKS.suffix).collect()] == [(2023, 3_000_000_000), (2023, 7)]


def test_landing_notes_line_breaks(spark, scratch):
    # Made-up texts; the last has a doubled quote and a line break between values only.
    texts = {"a": 'x;"1\n2"\n', "b": 'x;"12"\ny;z\n', "c": '"x""";1\n2;"y"\n'}
    rows = [(f"2023/01/{name}_Observacoes.csv", text) for name, text in texts.items()]
    land_text_entries(spark.createDataFrame(rows, "path string, text string"), scratch).collect()
    paths = landed_family_files(spark, scratch, REMARKS.suffix)
    assert [layout.line_breaks for _, layout in sorted(file_layouts(spark, paths).items())] == [True, False, False]
    assert files_with_line_breaks(spark, paths) == set(paths[:1])
    # A file changed since is searched again.
    _write(os.path.join(scratch, "2023/01/b_Observacoes.csv"), 'x;"1\n\n2"\n')
    assert [layout.line_breaks for _, layout in sorted(file_layouts(spark, paths).items())] == [True, True, False]


def test_register_period_from_file_name(spark, scratch):
    # A made-up register line, written under several file names.
    header = header_line(REGISTER.raw_header) + "\n"
    line = ";".join(["1", "N", "***.111.222-**", "123****"] + ["x"] * 23) + "\n"
    for name in ("202408_Cadastro.csv", "copia_202210_Cadastro.csv", "backup_Cadastro.csv", "2024_Cadastro.csv"):
        _write(os.path.join(scratch, "2024/08", name), header + line)
    got = loads.cleaned_scan(spark, scratch, REGISTER).select("nome_arquivo", "ano", "mes", "matricula").collect()
    assert sorted(tuple(r) for r in got) == sorted([
        ("202408_Cadastro.csv", "2024", "08", "123"),
        ("copia_202210_Cadastro.csv", "copi", "a", "123"),
        ("backup_Cadastro.csv", "back", "up", "123"),
        ("2024_Cadastro.csv", "2024", "", "123"),
    ])


def test_clustered_write_layout_and_pruning(spark, scratch):
    # Made-up taxpayer numbers spread over three months and five files.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    rows = [(f"{(i * 7919) % 100000:06d}", "2023", f"{1 + i % 3:02d}", f"f{i % 5}.csv") for i in range(3000)]
    df = spark.createDataFrame(rows, "cpf string, ano string, mes string, nome_arquivo string")
    db = f"t_{uuid.uuid4().hex[:8]}"
    table = write_partitioned_table(df, f"{db}.c", cluster_by="cpf", location=os.path.join(scratch, "wh"))
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert table.count() == 3000
    for part in glob.glob(os.path.join(scratch, "wh", "c", "_v*", "ano=2023", "mes=*")):
        ranges = []
        files = sorted(glob.glob(os.path.join(part, "*.parquet")))
        assert len(files) >= 1
        for f in files:
            cpfs = pq.read_table(f).column("cpf").to_pylist()
            assert cpfs == sorted(cpfs)
            ranges.append((cpfs[0], cpfs[-1]))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    plan = partition_read(spark, f"{db}.c", ano="2023", mes="01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "mes#" in plan
    plan = key_range_read(spark, f"{db}.c", "cpf", "010000", "019999")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cpf), GreaterThanOrEqual(cpf,010000), LessThanOrEqual(cpf,019999)]" in plan


def test_whole_table_replaced_on_write(spark, scratch):
    # Made-up rows in two years and a NULL partition.
    db = f"t_{uuid.uuid4().hex[:8]}"
    loc = os.path.join(scratch, "wh")
    df = spark.createDataFrame([("1", "2022", "01"), ("2", "2023", "01"), ("3", None, None)], "cpf string, ano string, mes string")
    write_partitioned_table(df, f"{db}.r", location=loc)
    out = write_partitioned_table(df.where("ano = '2023'"), f"{db}.r", location=loc)
    assert [tuple(r) for r in out.collect()] == [("2", "2023", "01")]


def test_replace_rows_by_file_is_idempotent(spark, scratch):
    # Made-up rows from four files, two of them in a partition with a NULL year.
    db = f"t_{uuid.uuid4().hex[:8]}"
    schema = "cpf string, nome_arquivo string, ano string, mes string"
    base = spark.createDataFrame(
        [("1", "a.csv", "2023", "01"), ("2", "b.csv", "2023", "01"), ("3", "a.csv", None, "02"), ("4", "c.csv", "2023", "03"),
         ("5", "d.csv", None, "02")], schema
    )
    write_partitioned_table(base, f"{db}.m", cluster_by="cpf", location=os.path.join(scratch, "wh"))
    new = spark.createDataFrame([("9", "a.csv", "2023", "05")], schema)
    files = spark.createDataFrame([("a.csv",)], "nome_arquivo string")
    for _ in range(2):
        out = replace_rows_by_file(spark, f"{db}.m", new, files)
        assert sorted(tuple(r) for r in out.collect()) == [
            ("2", "b.csv", "2023", "01"), ("4", "c.csv", "2023", "03"), ("5", "d.csv", None, "02"), ("9", "a.csv", "2023", "05")
        ]


def test_land_text_entries_replace_and_report(spark, scratch):
    # Made-up entry texts, one in a subfolder.
    df = spark.createDataFrame([("2023/01/x.txt", "olá\n"), ("2023/01/sub/y.txt", "é")], "path string, text string")
    got = {r.landed_path: r.n_chars for r in land_text_entries(df, scratch).collect()}
    assert got == {"2023/01/x.txt": 4, "2023/01/sub/y.txt": 1}
    with open(os.path.join(scratch, "2023/01/x.txt"), encoding="utf-8") as f:
        assert f.read() == "olá\n"
    assert not [n for n in os.listdir(os.path.join(scratch, "2023/01")) if n.startswith(".")]


def register_file(*names: str) -> str:
    """A made-up register file with one line for each name."""
    lines = [";".join(["1", name, "***.111.222-**", "123****"] + ["x"] * 23) for name in names]
    return "\n".join([header_line(REGISTER.raw_header), *lines]) + "\n"


def test_register_values_keep_their_line_breaks(spark, scratch):
    # Made-up names: one runs over two lines, one holds a separator and quotes.
    _write(os.path.join(scratch, "2023/01/202301_Cadastro.csv"), register_file('"linha 1\nlinha 2"', "B"))
    _write(os.path.join(scratch, "2023/02/202302_Cadastro.csv"), register_file('"C;""c"""'))
    paths = landed_family_files(spark, scratch, REGISTER.suffix)
    assert files_with_line_breaks(spark, paths) == {p for p in paths if "202301" in p}
    got = loads.cleaned_scan(spark, scratch, REGISTER).select("nome", "mes", "diploma_ingresso_servico_publico").collect()
    assert sorted(tuple(r) for r in got) == [("B", "01", "x"), ('C;"c"', "02", "x"), ("linha 1\nlinha 2", "01", "x")]
    records = scan_family(spark, scratch, REGISTER).groupBy(FILE_COL).count().collect()
    assert {tuple(r) for r in records} == {("202301_Cadastro.csv", 2), ("202302_Cadastro.csv", 1)}


@pytest.mark.parametrize("merge", [False, True])
def test_a_stop_before_any_catalog_step_leaves_the_old_table(spark, scratch, monkeypatch, merge):
    # Made-up rows in three months; the change moves one and drops another.
    table, location = f"t_{uuid.uuid4().hex[:8]}.s", os.path.join(scratch, "wh")
    schema = "cpf string, nome_arquivo string, ano string, mes string"
    old = [("1", "a.csv", "2023", "01"), ("2", "b.csv", "2023", "02"), ("3", "b.csv", "2023", "03")]
    write_partitioned_table(spark.createDataFrame(old, schema), table, location=location)
    new = spark.createDataFrame([("4", "b.csv", "2023", "01")], schema)
    files = new.select("nome_arquivo")
    run_sql = type(spark).sql
    steps = {"left": 0}

    def stopping_sql(session, text, *args, **kwargs):
        if text.startswith(("CREATE TABLE", "ALTER", "CREATE OR REPLACE")):
            if steps["left"] == 0:
                raise InterruptedError(text)
            steps["left"] -= 1
        return run_sql(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping_sql)
    stops = 0
    while True:
        steps["left"] = stops
        try:
            replace_rows_by_file(spark, table, new, files) if merge else write_partitioned_table(new, table)
            break
        except InterruptedError:
            stops += 1
            assert sorted(tuple(r) for r in spark.table(table).collect()) == old
    assert stops == 3
    kept = old[:1] if merge else []
    assert sorted(tuple(r) for r in spark.table(table).collect()) == kept + [("4", "b.csv", "2023", "01")]
