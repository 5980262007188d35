"""Scans of landed CSV files and header validation.

Landed files live at ``<root>/<yyyy>/<MM>/<name>``; a family is every file ending in its suffix, read as one
implicit UNION ALL. The plain scans need equal headers: a month with reordered columns fails them instead of silently
misaligning. The loads read each file by its own header, so months may order, lack or add columns.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from monthly_lake.functions.files import source_file_name
from monthly_lake.specs import DatasetSpec

FILE_COL = "__source_file"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}


def family_glob(root: str, suffix: str) -> str:
    return f"{root.rstrip('/')}/*/*/*_{suffix}"


def csv_glob_scan(
    spark: SparkSession, root: str, suffix: str, multiline: bool = False, **options: str
) -> DataFrame:
    """Every landed ``*_<suffix>`` file two folders below ``root``, all columns as text named by the header.

    ``multiline`` lets quoted values hold line breaks; it makes each file one split, so it is used only for
    families whose values can hold them.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    return reader.options(**options).csv(family_glob(root, suffix))


def landed_family_files(spark: SparkSession, root: str, suffix: str) -> list[str]:
    """Paths of the files that the family glob matches (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(family_glob(root, suffix))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])


def has_landed_files(spark: SparkSession, root: str, suffix: str) -> bool:
    """Whether the family glob matches any file."""
    return bool(landed_family_files(spark, root, suffix))


def csv_infer_scan(
    spark: SparkSession, root: str, suffix: str, multiline: bool = False, **options: str
) -> DataFrame:
    """The same scan with whole-number columns typed as int, or bigint if values need it (an extra full pass).

    A column that holds anything but integers, such as dates, decimals or true and false, stays text as written.
    """
    inferred = csv_glob_scan(spark, root, suffix, multiline, inferSchema="true", **options).schema
    whole = (IntegerType(), LongType())
    types = [StructField(f.name, f.dataType if f.dataType in whole else StringType()) for f in inferred]
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    return reader.options(**options).schema(StructType(types)).csv(family_glob(root, suffix))


def with_source_file(raw: DataFrame) -> DataFrame:
    """Attach each row's source file name before any projection hides the scan's metadata column."""
    return raw.select("*", source_file_name().alias(FILE_COL))


def as_literal_path(path: str) -> str:
    """The path with the characters escaped that a reader would take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def files_with_line_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """The files in which a quoted value runs over a line: some line of theirs holds an odd number of quotes."""
    lines = spark.read.text([as_literal_path(p) for p in paths])
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = lines.where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("name")).distinct()
    names = {unquote(r.name) for r in found.collect()}
    return {p for p in paths if p.rsplit("/", 1)[1] in names}


class FileLayout(NamedTuple):
    """A landed file's own header, and whether quoted values run over its lines."""

    header: tuple[str, ...]
    line_breaks: bool


def file_layouts(spark: SparkSession, paths: list[str]) -> dict[str, FileLayout]:
    """The layout of each file that has a header; empty files are left out.

    Landing jobs note beside each file whether its values hold line breaks. Only files without such a note, or
    changed since, are searched for them.
    """
    rows = first_lines(spark.createDataFrame([(p,) for p in paths], "path string")).collect()
    unknown = [r.path for r in rows if r.line_breaks is None]
    broken = {r.path for r in rows if r.line_breaks} | (files_with_line_breaks(spark, unknown) if unknown else set())
    headers = {r.path: next(csv.reader([r.first_line.strip("\ufeff\r")], delimiter=";"), []) for r in rows}
    return {path: FileLayout(tuple(header), path in broken) for path, header in headers.items() if header}


def scan_files(spark: SparkSession, paths: list[str], spec: DatasetSpec) -> DataFrame:
    """The rows of the given files of one family as text, each with its source file name.

    Every value stands in the column that its own file's header names; files of one layout are read together. The family's
    columns come first, NULL for files without them, then any others under their own names. A file
    without the column that rows are kept by is an error. Only files with line breaks inside values are read whole by
    one task each; the others stay splittable.
    """
    layouts = file_layouts(spark, paths)
    keyless = sorted(path for path, layout in layouts.items() if spec.key_header not in layout.header)
    if keyless:
        raise ValueError(f"{spec.family} files without the column {spec.key_header}: {keyless}")
    parts = [spark.createDataFrame([], ", ".join(f"`{name}` string" for name in [*spec.raw_header, FILE_COL]))]
    for layout in sorted(set(layouts.values())):
        schema = StructType([StructField(name, StringType()) for name in layout.header])
        reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(layout.line_breaks).lower()).schema(schema)
        chosen = sorted(as_literal_path(path) for path, own in layouts.items() if own == layout)
        parts.append(with_source_file(reader.csv(chosen)))
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def with_whole_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Those of the text ``columns`` in which every value is a whole number as int, or bigint if values need it.

    This takes a pass over all rows. A column without any value stays text.
    """
    found = []
    for i, c in enumerate(columns):
        number = F.when(F.col(f"`{c}`").rlike("^[-+]?[0-9]+$"), F.col(f"`{c}`").try_cast("bigint"))
        found += [F.count_if(F.col(f"`{c}`").isNotNull() & number.isNull()).alias(f"other{i}"), F.max(F.abs(number)).alias(f"most{i}")]
    seen = df.agg(*found).first()
    types = {
        c: "int" if seen[f"most{i}"] < 2**31 else "bigint"
        for i, c in enumerate(columns)
        if not seen[f"other{i}"] and seen[f"most{i}"] is not None
    }
    return df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items()})


def scan_family(spark: SparkSession, root: str, spec: DatasetSpec, infer_schema: bool = False) -> DataFrame:
    """All landed rows of a family, each with its source file name; values keep their line breaks.

    ``infer_schema`` types the columns of whole numbers as such; amounts stay text.
    """
    paths = landed_family_files(spark, root, spec.suffix)
    if not paths:
        return with_source_file(csv_glob_scan(spark, root, spec.suffix))  # fails and names the pattern
    rows = scan_files(spark, paths, spec)
    if not infer_schema:
        return rows
    amounts = {raw for raw, name in spec.mapping if name in spec.money_columns}
    return with_whole_numbers(rows, [c for c in rows.columns if c not in amounts and c != FILE_COL])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def list_landed_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Paths (``path``, a URI) of every file at any depth under ``root`` whose name matches ``pattern``.

    Uses the binary-file source with only the path selected, so file contents are never read. A landing
    root that does not exist yet has no files.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], "path string")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path")
    )


def first_lines(files: DataFrame, path_col: str = "path") -> DataFrame:
    """The first line of each listed file, read by streaming only up to the first line break.

    ``line_breaks`` says whether later lines belong to values, as noted when the file landed; NULL if it isn't known.
    """

    def read(batches):
        from monthly_lake.sources.landing import filesystem, noted_line_breaks

        for pdf in batches:
            out = []
            for uri in pdf[path_col]:
                fs, path = filesystem(uri)
                with fs.open_input_stream(path) as s:
                    buf = b""
                    while b"\n" not in buf:
                        chunk = s.read(65536)
                        if not chunk:
                            break
                        buf += chunk
                out.append((uri, buf.split(b"\n", 1)[0].decode("utf-8", errors="replace"), noted_line_breaks(fs, path)))
            yield pd.DataFrame(out, columns=[path_col, "first_line", "line_breaks"]).astype({"line_breaks": "boolean"})

    schema = f"{path_col} string, first_line string, line_breaks boolean"
    return files.select(path_col).repartition(F.col(path_col)).mapInPandas(read, schema)
