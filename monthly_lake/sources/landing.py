"""Landing zone writers: text files whose names are data.

``DataFrameWriter`` picks its own file names, so landed files are written from ``mapInPandas``. Each file's rows go
to one task, which streams them batch by batch (a file is never gathered in memory, and rows are not sorted unless asked). Every file is written under a temporary name in its folder and
renamed into place when complete, so a reader never sees a partial file; a retried task rewrites the same
temporary name and renames again, so repeating a landing changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthly_lake.session import broadcast_if_small, checkpoint_dir

LANDED_SCHEMA = "landed_path string, n_lines long, n_chars long, error string"

# Characters that force a CSV field into quotes: the separator, the quote, line breaks and edge blanks.
_NEEDS_QUOTES = '[;"\\r\\n]|^\\s|\\s$'


def csv_field(c: str | Column) -> Column:
    """One ``;``-separated CSV field: NULL as an empty field, quoted (with doubled quotes) when needed."""
    col = F.col(c) if isinstance(c, str) else c
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.isNull(), F.lit("")).when(col.rlike(_NEEDS_QUOTES), quoted).otherwise(col)


def csv_line(columns: Sequence[str]) -> Column:
    """A whole CSV record of ``columns`` (no line terminator), built JVM-side.

    Few records need quotes. Whether one may is looked up in the joined record, and only then in each value.
    """
    joined = F.array_join(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns]), ";")

    def without_quotes(line: Column) -> Column:
        """The joined record, or NULL if a value may need quotes; the record is joined once for all these looks at it."""
        unusual = reduce(or_, [line.contains(text) for text in ('"', "\r", "\n", "\t", "\x0b", "\f", "; ", " ;")])
        separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";"), F.lit("")))
        return F.when(~(unusual | line.startswith(" ") | line.endswith(" ") | (separators >= len(columns))), line)

    quoted = F.concat_ws(";", F.transform(F.array(*[F.col(c) for c in columns]), csv_field))
    return F.coalesce(F.get(F.transform(F.array(joined), without_quotes), F.lit(0)), quoted)


def header_line(raw_header: Sequence[str]) -> str:
    return ";".join(raw_header)


# Hadoop object-store schemes and the pyarrow scheme that reaches the same store.
HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "abfs": "abfs", "abfss": "abfs"}


def filesystem(root: str):
    """The pyarrow file system and base path of a landing root given as a path or a Hadoop-style URI."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), root.removeprefix("file://").removeprefix("file:").rstrip("/")
    if "://" in root:
        scheme, rest = root.split("://", 1)
        fs, base = pafs.FileSystem.from_uri(f"{HADOOP_SCHEMES.get(scheme, scheme)}://{rest}")
        return fs, base.rstrip("/")
    return pafs.LocalFileSystem(), root.rstrip("/")


def _temp_name(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.landing"


def _note_name(path: str) -> str:
    """Where a landed file's note is; readers of tables skip folders with such a name."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_line_breaks/{name}"


#: Tasks that files are dealt to at most, and files whose numbers may be broadcast.
MAX_TASKS = 2_000
MAX_FILES = 100_000


class LandingFile:
    """A text file written under a temporary name, and renamed into place when it is closed.

    A note on it holds its size and whether a quoted value runs over a line, so that loads know, without reading it,
    whether it can be split. ``lines`` counts the lines written; a line break within a quoted value starts no new one.
    ``sha256`` is the digest of what has been written.
    """

    def __init__(self, fs, path: str):
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self._fs, self._path, self._out = fs, path, fs.open_output_stream(_temp_name(path))
        self._quoted, self._line_breaks, self._size = False, False, 0
        self._breaks, self._ended = 0, True
        self._digest = hashlib.sha256()

    def write(self, text: str) -> None:
        data = text.encode("utf-8")
        self._out.write(data)
        self._digest.update(data)
        self._size += len(data)
        between = data.split(b'"')
        quoted = between[1 - self._quoted :: 2]  # a doubled quote leaves and enters a value again
        self._line_breaks = self._line_breaks or any(b"\n" in part for part in quoted)
        self._breaks += sum(part.count(b"\n") for part in between[self._quoted :: 2])
        self._ended = data.endswith(b"\n") if data else self._ended
        self._quoted ^= len(between) % 2 == 0

    @property
    def lines(self) -> int:
        return self._breaks + (not self._ended)

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()

    def close(self) -> None:
        self._out.close()
        note_path = _note_name(self._path)
        self._fs.create_dir(note_path.rpartition("/")[0], recursive=True)
        with self._fs.open_output_stream(note_path) as note:
            note.write(f"{self._size} {int(self._line_breaks)}".encode())
        self._fs.move(_temp_name(self._path), self._path)


def move_landed(fs, path: str, target: str) -> None:
    """Give a landed file its name, in place of an earlier file there; doing so again changes nothing."""
    for one, other in ((_note_name(path), _note_name(target)), (path, target)):
        if fs.get_file_info(one).type != FileType.NotFound:
            fs.move(one, other)


def remove_landed(fs, path: str) -> None:
    """Remove a file that the running job landed itself, and the note on it."""
    for one in (_note_name(path), path):
        if fs.get_file_info(one).type != FileType.NotFound:
            fs.delete_file(one)


def noted_line_breaks(fs, path: str) -> bool | None:
    """Whether values of the landed file hold line breaks; None without a note on it as it is now."""
    try:
        with fs.open_input_stream(_note_name(path)) as note:
            size, line_breaks = note.read().split()
    except FileNotFoundError:
        return None
    return line_breaks == b"1" if int(size) == fs.get_file_info(path).size else None


def one_file_a_task(rows: DataFrame, path_col: str) -> DataFrame:
    """Deal rows so that each file's are in one task and, up to ``MAX_TASKS`` files, no task has those of two.

    Hashed paths would put several large files into one task.
    """
    checkpoint_dir(rows.sparkSession)
    paths = rows.select(path_col).distinct()
    files = paths.select(F.col(path_col).alias("_path"), (F.row_number().over(Window.orderBy(path_col)) - 1).alias("_file"))
    files = files.checkpoint()  # the short list of files, with a fixed number for each
    tasks = min(max(files.count(), 1), MAX_TASKS)
    numbered = rows.join(broadcast_if_small(files, MAX_FILES), F.col(path_col).eqNullSafe(F.col("_path")))
    dealt = numbered.withColumn("_file", F.col("_file") % tasks).repartitionById(tasks, "_file")
    return dealt.select(*rows.columns)


def write_text_files(
    df: DataFrame,
    root: str,
    path_col: str = "path",
    line_col: str = "line",
    header_col: str | None = None,
    headers: Mapping[str, str] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Write each distinct ``path`` (relative to ``root``) as one UTF-8 text file of its ``line`` values.

    With ``header_col`` and ``headers``, each file starts with ``headers[value of header_col]``. Returns one
    status row per file: landed_path, n_lines (data lines), n_chars (characters written), error.
    An existing file at a path is replaced; no other file is touched.
    """
    keep = [path_col, line_col] + ([header_col] if header_col else [])
    prepared = one_file_a_task(df.select(*keep, *[c for c in order_by if c not in keep]), path_col)
    if order_by:
        prepared = prepared.sortWithinPartitions(path_col, *order_by)
    headers = dict(headers or {})

    def land(batches):
        fs, base = filesystem(root)
        open_: dict = {}

        def opened(path, header) -> list:
            file = LandingFile(fs, f"{base}/{path}")
            text = "" if header is None else header + "\n"
            file.write(text)
            return [file, 0, len(text)]

        for pdf in batches:
            for path, rows in pdf.groupby(path_col, sort=False, dropna=False):
                if path not in open_:
                    open_[path] = opened(path, headers.get(rows[header_col].iloc[0]) if header_col else None)
                state, text = open_[path], "\n".join(rows[line_col].tolist()) + "\n"
                state[0].write(text)
                state[1] += len(rows)
                state[2] += len(text)
        for path, (file, lines, chars) in open_.items():
            file.close()
            yield pd.DataFrame([(path, lines, chars, None)], columns=["landed_path", "n_lines", "n_chars", "error"])

    return prepared.mapInPandas(land, LANDED_SCHEMA)


def land_text_entries(df: DataFrame, root: str, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Write each row's whole ``text`` as the UTF-8 file ``root/path`` (temporary name, then rename).

    One row per file; rows are spread over tasks by path. Returns landed_path, n_lines (0), n_chars, error;
    a failure to write one file becomes its error row and does not stop the others.
    """
    prepared = df.select(path_col, text_col).repartition(F.col(path_col))

    def land(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            out = []
            for path, text in zip(pdf[path_col], pdf[text_col]):
                try:
                    file = LandingFile(fs, f"{base}/{path}")
                    file.write(text)
                    file.close()
                    out.append((path, 0, len(text), None))
                except Exception as exc:
                    out.append((path, 0, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["landed_path", "n_lines", "n_chars", "error"])

    return prepared.mapInPandas(land, LANDED_SCHEMA)
