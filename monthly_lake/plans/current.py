"""Current content of each period, the common input of the analytics.

A period's current content is its highest revision that is a real archive. Payroll and remarks are taken as
distinct lines (an exact repeat counts once); the register is taken from each period's own register file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthly_lake.functions.money import parse_decimal_comma
from monthly_lake.sources.lines import LineStore, current_lines
from monthly_lake.specs import MONEY_COLUMNS


def with_parsed_money(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Replace decimal-comma text columns by ``decimal(15,2)`` values in one projection."""
    return df.withColumns({c: parse_decimal_comma(c) for c in columns})


def current_payroll(store: LineStore, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct current payroll lines with a cpf, amounts parsed; ``period`` is the release's period.

    With ``columns``, only those are carried, one row for each distinct whole line.
    """
    lines = store.payroll.where(F.col("cpf").isNotNull())
    found = current_lines(lines, store.releases, columns=columns)
    return with_parsed_money(found, [c for c in MONEY_COLUMNS if c in found.columns])


def paid_persons(store: LineStore) -> DataFrame:
    """``period, id_servidor_portal`` of the persons on current payroll lines with a cpf, each once."""
    lines = store.payroll.where(F.col("cpf").isNotNull() & F.col("id_servidor_portal").isNotNull())
    return current_lines(lines, store.releases, distinct=False, columns=["id_servidor_portal"]).distinct()


def current_register(store: LineStore, release_ids: Sequence[int] | None = None) -> DataFrame:
    """Current register rows from each period's own ``<period>_Cadastro.csv`` file, id present.

    ``release_ids`` reads the rows of those releases alone; the filter reaches the scan.
    """
    register = store.register if release_ids is None else store.register.where(F.col("release_id").isin(list(release_ids)))
    lines = current_lines(register, store.releases, distinct=False)
    return lines.where(
        (F.col("file_name") == F.concat(F.col("period"), F.lit("_Cadastro.csv")))
        & F.col("id_servidor_portal").isNotNull()
    )


def current_remarks(store: LineStore) -> DataFrame:
    """Distinct current remark lines with cpf and id present."""
    lines = store.remarks.where(F.col("cpf").isNotNull() & F.col("id_servidor_portal").isNotNull())
    return current_lines(lines, store.releases, distinct=True)
