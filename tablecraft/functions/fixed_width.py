"""Column expressions that slice and parse fixed-width records.

A layout row names a field by 1-based start column and length. Characters
past the end of a short record count as blanks; fields are trimmed of spaces
and an empty field is NULL. Parsing never raises: a field that cannot be
read yields NULL and a separate ``bad`` flag, so callers can route the
record to a reject table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Impossible interview dates that the source is known to contain, with the
# dates they stand for (the month's last day).
DATE_REPAIRS = {"02292014": "2014-02-28", "09312014": "2014-09-30"}

DIGITS = "^[0-9]+$"


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    length: int
    value_type: str = "text"
    implied_decimals: int = 0


def raw_field(record: str | Column, start: int, length: int) -> Column:
    """Trimmed characters start..start+length-1 (1-based); NULL when blank."""
    rec = F.col(record) if isinstance(record, str) else record
    piece = F.trim(F.substring(rec, start, length))
    return F.when(piece != "", piece)


def parse_mmddyyyy(raw: Column, repairs: dict[str, str] | None = None) -> Column:
    """MMDDYYYY text to a date; listed repairs first; anything else invalid gives NULL."""
    repairs = DATE_REPAIRS if repairs is None else repairs
    expr = F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "MMddyyyy"))
    for bad, fixed in repairs.items():
        expr = F.when(raw == F.lit(bad), F.lit(fixed).cast("date")).otherwise(expr)
    return expr


def parse_field(raw: Column, f: Field) -> tuple[Column, Column]:
    """(typed value, bad flag) for one field's raw text."""
    if f.value_type == "integer":
        ok = raw.rlike(DIGITS)
        return F.when(ok, raw.try_cast("bigint")).try_cast("int"), raw.isNotNull() & ~ok
    if f.value_type == "decimal":
        ok = raw.rlike(DIGITS)
        return F.when(ok, raw.try_cast("bigint") / F.lit(10.0 ** f.implied_decimals)), raw.isNotNull() & ~ok
    if f.value_type == "date":
        value = parse_mmddyyyy(raw)
        return value, raw.isNotNull() & value.isNull()
    return raw, F.lit(False)


SPARK_TYPES = {"integer": "int", "decimal": "double", "date": "date", "text": "string"}
