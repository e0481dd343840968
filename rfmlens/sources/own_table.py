"""Reads invoice lines from a user's own table, whatever its columns are called.

The mapping names, for each scoring column, the source column that holds it. It
is checked first. Then every value is checked once, over the whole source: one
that does not read exactly as its column's type stops the run, so no amount or
time is ever lost as a null or rounded on the way in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import INVOICE_LINES_SCHEMA, SCORING_COLUMNS

_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*"
_TIME = r"\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6}0*)?)?)?\s*"


@dataclass(frozen=True)
class InvoiceSource:
    """A registered table or view by ``table`` name, or files by ``format`` and ``path``."""

    table: str | None = None
    format: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table and not (self.format or self.path):
            return spark.read.table(self.table)
        if self.format and self.path and not self.table:
            # A quoted empty text stays empty; only a field with nothing in it is null.
            defaults = {"header": "true", "nullValue": "\0"} if self.format.lower() == "csv" else {}
            return spark.read.format(self.format).options(**(defaults | self.options)).load(self.path)
        raise ValueError("an invoice source is either a table name, or a format and a path")


def _exact_number(text: Column, digits: int, scale: int) -> Column:
    """The number that ``text`` states, null if it has more decimal places than ``scale`` or is no number."""
    fits = text.rlike(rf"\A{_NUMBER}\z") & ~text.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]")
    whole = F.regexp_replace(text, rf"(\.[0-9]{{{scale}}})0+\s*\z", "$1") if scale else F.regexp_replace(text, r"\.0*\s*\z", "")
    return F.when(fits, whole.try_cast(f"decimal({digits},{scale})"))


def _typed(name: str, value: Column, source_type: str) -> Column:
    kind = INVOICE_LINES_SCHEMA[name].dataType.simpleString()
    if kind == "string":
        return value.cast("string")
    if kind == "timestamp_ntz":
        if source_type.startswith("timestamp") or source_type == "date":
            return value.cast(kind)
        text = value.cast("string")
        return F.when(text.rlike(rf"\A{_TIME}\z"), text.try_cast(kind))
    if kind == "bigint":
        return _exact_number(value.cast("string"), 38, 0).try_cast(kind)
    return _exact_number(value.cast("string"), 18, 4)


def invoice_lines_from(source: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The six scoring columns of ``source``, typed; ``columns`` maps each one to its source column.

    Fails before reading any row if the mapping is incomplete or names an absent
    column, and before returning if a value does not read as its column's type.
    Invoice numbers and countries stay as they are written.
    """
    missing = [c for c in SCORING_COLUMNS if c not in columns]
    absent = sorted({columns[c] for c in SCORING_COLUMNS if c in columns} - set(source.columns))
    unknown = sorted(set(columns) - set(SCORING_COLUMNS))
    problems = [f"{what}: {', '.join(names)}" for what, names in (("not mapped", missing), ("not in the source", absent), ("no scoring column", unknown)) if names]
    if problems:
        raise ValueError("column mapping " + "; ".join(problems))
    types = dict(source.dtypes)
    raw = source.select(*[F.col("`" + columns[c].replace("`", "``") + "`").alias(c) for c in SCORING_COLUMNS])
    typed = {c: _typed(c, F.col(c), types[columns[c]]) for c in SCORING_COLUMNS}
    checked = [c for c in SCORING_COLUMNS if INVOICE_LINES_SCHEMA[c].dataType.simpleString() != "string"]
    unread = {c: F.when(F.col(c).isNotNull() & typed[c].isNull(), F.col(c).cast("string")) for c in checked}
    found = raw.agg(*[F.count(v).alias(f"n_{c}") for c, v in unread.items()], *[F.min(v).alias(c) for c, v in unread.items()]).first()
    bad = [f"{found[f'n_{c}']} values of {columns[c]}, such as {found[c]!r}, do not read as {INVOICE_LINES_SCHEMA[c].dataType.simpleString()}" for c in checked if found[f"n_{c}"]]
    if bad:
        raise ValueError("; ".join(bad))
    return raw.select(*[typed[c].alias(c) for c in SCORING_COLUMNS])
