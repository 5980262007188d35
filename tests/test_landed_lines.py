"""How the current lines of each file are found and written as CSV records."""

from __future__ import annotations

from pyspark.sql import functions as F

from monthly_lake.sources.landing import csv_field, csv_line
from monthly_lake.sources.lines import current_file_lines


def test_lines_are_not_shuffled_to_find_their_files(spark):
    releases = spark.createDataFrame(
        [(1, "202301", 1), (2, "202301", 2), (3, "202302", 1)], "release_id long, period string, revision int"
    ).select("*", F.lit(200).alias("http_status"), F.lit("application/zip").alias("content_type"))
    rows = [(1, "a.csv", "old"), (1, "b.csv", "only"), (2, "a.csv", "new"), (2, "a.csv", "new"), (3, "a.csv", None)]
    lines = spark.createDataFrame(rows, "release_id long, file_name string, nome string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = current_file_lines(lines, releases)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        got = sorted((r.release_id, r.file_name, r.nome or "", r.period) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert got == [(1, "b.csv", "only", "202301"), (2, "a.csv", "new", "202301"), (2, "a.csv", "new", "202301"), (3, "a.csv", "", "202302")]


def test_records_quote_exactly_the_values_that_need_it(spark):
    # Made-up values: separators, quotes, line breaks, edge blanks, control characters, empty text and NULL.
    values = ["a", "", None, "a;b", 'a"b', "a\nb", "a\r", " a", "a ", "\ta", "a\x0b", "\x0c", "a b", "a\x1fb", "\x1f a", "é ç"]
    rows = [(one, other, "z") for one in values for other in values]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    each = F.concat_ws(";", *[csv_field(c) for c in df.columns])
    got = df.select(csv_line(df.columns).alias("line"), each.alias("each")).collect()
    assert len(got) == len(rows) and all(r.line == r.each for r in got)


def test_values_are_searched_once_for_what_needs_quotes(spark):
    columns = [f"c{i}" for i in range(30)]
    df = spark.createDataFrame([tuple("a" for _ in columns)], ", ".join(f"{c} string" for c in columns))
    plan = df.select(csv_line(columns).alias("line"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 1


def test_records_are_joined_once_unless_they_need_quotes(spark):
    df = spark.createDataFrame([("a", "b")], "a string, b string")
    plan = df.select(csv_line(df.columns).alias("line"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("array_join(") == 1 and plan.count("concat_ws(") == 1
