"""Exact repeats of published register lines."""

from __future__ import annotations

import datetime as dt
import re

from monthly_lake.plans.quality import dedup_exact_lines


def test_repeats_are_counted_by_digest(spark, tmp_path):
    # Made-up lines whose fields differ only in NULL and empty text, or in where one field ends.
    fields = [("a", None), ("a", ""), ("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("-", "1:a"), (None, None), (None, None), ("1:a", None)]
    rows = [(1, "202301_Cadastro.csv", dt.datetime(2023, 2, 1), *pair) for pair in fields]
    schema = "release_id long, file_name string, file_time timestamp, nome string, cpf string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "register_lines.parquet"))
    found = dedup_exact_lines(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, "202301_Cadastro.csv", 10, 8, 2)]
    # Whole lines as keys would fill a task's memory.
    dealt_by = re.findall(r"hashpartitioning\((.*)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and not any("nome" in keys for keys in dealt_by)
