"""Slice predicates: the members of the cube's dimensions.

A dimension is an ordered list of members; each member is a label and a
boolean Column. Members may overlap (a row is in its own segment and in
``geral``; in every trailing window at least as long as its age; in several
periods), so a row is tagged with the array of labels whose predicate holds
rather than with a single value.

Labels follow the contract vocabulary:

* segment members compare a column with the label; ``geral`` is every row;
* ``ultimos<N>Dias`` holds rows whose age in calendar days (``as_of`` minus
  the row's date) is between 0 and N;
* ``ultimo<N>mes`` / ``ultimos<N>meses`` holds rows dated from ``as_of``
  minus N months (clamped to month end) through ``as_of``;
* ``diurno`` is 06:00-21:59, ``noturno`` 22:00-05:59, ``finalSemana``
  Saturday or Sunday, ``dia<a>A<b>`` days of month a..b, ``geral`` all rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_LABEL = "geral"

_DAYS = re.compile(r"^ultimos?(\d+)dias?$", re.IGNORECASE)
_MONTHS = re.compile(r"^ultimos?(\d+)(mes|meses)$", re.IGNORECASE)
_DAY_RANGE = re.compile(r"^dia(\d+)A(\d+)$")
_HOUR_RANGE = re.compile(r"^hora(\d+)A(\d+)$")


def snake_label(label: str) -> str:
    """``ultimos7Dias`` -> ``ultimos_7_dias``, ``dia1A8`` -> ``dia_1_8``."""
    parts = re.sub(r"(?<=\d)A(?=\d)", "_", label)
    return re.sub(r"(?<=[a-z])(?=[A-Z0-9])|(?<=\d)(?=[A-Z])", "_", parts).lower()


def camel_label(label: str) -> str:
    """The inverse of ``snake_label``; a label without ``_`` is returned as it is."""
    first, *rest = re.sub(r"(?<=\d)_(?=\d)", "A", label).split("_")
    return first + "".join(part[:1].upper() + part[1:] for part in rest)


@dataclass(frozen=True)
class Member:
    label: str
    predicate: Column


@dataclass(frozen=True)
class Dimension:
    name: str
    members: tuple[Member, ...]

    @property
    def labels(self) -> list[str]:
        return [m.label for m in self.members]

    def label_array(self) -> Column:
        """Array of the labels whose predicate holds for the row, in order."""
        tagged = F.array(*[F.when(m.predicate, F.lit(m.label)) for m in self.members])
        return F.filter(tagged, lambda x: x.isNotNull())


def as_date(as_of: str | date | Column) -> Column:
    """A date given as text, as a date, or for each row by a column."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of)))


def age_in_days(time_col: str | Column, as_of: str | date | Column) -> Column:
    """Calendar days from the row's date to ``as_of`` (negative in the future)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.datediff(as_date(as_of), F.to_date(t))


def trailing_days(label: str) -> int | None:
    m = _DAYS.match(label)
    return int(m.group(1)) if m else None


def trailing_months(label: str) -> int | None:
    m = _MONTHS.match(label)
    return int(m.group(1)) if m else None


def equals_member(label: str, column: str) -> Member:
    """``geral`` matches every row, nulls included; others compare the column."""
    if label == ALL_LABEL:
        return Member(label, F.lit(True))
    return Member(label, F.col(column) == F.lit(label))


def window_member(label: str, time_col: str, as_of: str | date | Column) -> Member:
    """A trailing window member: ``ultimos<N>Dias`` or ``ultimos<N>meses``."""
    if label == ALL_LABEL:
        return Member(label, F.lit(True))
    days = trailing_days(label)
    if days is not None:
        return Member(label, age_in_days(time_col, as_of).between(0, days))
    months = trailing_months(label)
    if months is not None:
        day = F.to_date(F.col(time_col))
        start = F.add_months(as_date(as_of), -months)
        return Member(label, day.between(start, as_date(as_of)))
    raise ValueError(f"unknown window label {label!r}")


def period_member(label: str, time_col: str) -> Member:
    """A calendar-period member over the wall-clock time column."""
    t = F.col(time_col)
    hour = F.hour(t)
    if label == ALL_LABEL:
        return Member(label, F.lit(True))
    if label == "diurno":
        return Member(label, hour.between(6, 21))
    if label == "noturno":
        return Member(label, (hour >= 22) | (hour < 6))
    if label == "finalSemana":
        return Member(label, F.dayofweek(t).isin(1, 7))
    m = _DAY_RANGE.match(label)
    if m:
        return Member(label, F.dayofmonth(t).between(int(m.group(1)), int(m.group(2))))
    m = _HOUR_RANGE.match(label)
    if m:
        return Member(label, hour.between(int(m.group(1)), int(m.group(2))))
    raise ValueError(f"unknown period label {label!r}")


def segment_dimension(column: str, segments: list[str], name: str = "subproduto") -> Dimension:
    labels = list(segments) + ([] if ALL_LABEL in segments else [ALL_LABEL])
    return Dimension(name, tuple(equals_member(lbl, column) for lbl in labels))


def window_dimension(
    time_col: str, as_of: str | date | Column, labels: list[str], name: str = "janela"
) -> Dimension:
    return Dimension(name, tuple(window_member(lbl, time_col, as_of) for lbl in labels))


def period_dimension(time_col: str, labels: list[str], name: str = "periodo") -> Dimension:
    return Dimension(name, tuple(period_member(lbl, time_col) for lbl in labels))


_FAMILIES = {"subproduto": "equals", "janela": "window", "periodo": "period"}


def dimension_from_contract(
    name: str, members: list[dict[str, str]], as_of: str | date | Column, family: str | None = None
) -> Dimension:
    """Build a dimension from the contract form ``[{label: column}, ...]``.

    The dimension name picks the predicate family (``subproduto`` compares
    values, ``janela`` is a trailing window, ``periodo`` a calendar period);
    ``family`` overrides it for other names.
    """
    kind = family or _FAMILIES.get(name)
    if kind is None:
        raise ValueError(f"dimension {name!r} has no predicate family; pass family=")
    built = []
    for member in members:
        if len(member) != 1:
            raise ValueError(f"dimension {name!r}: each member maps one label to one column")
        ((label, column),) = member.items()
        if kind == "equals":
            built.append(equals_member(label, column))
        elif kind == "window":
            built.append(window_member(label, column, as_of))
        elif kind == "period":
            built.append(period_member(label, column))
        else:
            raise ValueError(f"unknown predicate family {kind!r}")
    return Dimension(name, tuple(built))


def widest_days(dimension: Dimension) -> int | None:
    """Largest day count among a window dimension's members, if all are day windows."""
    days = [trailing_days(lbl) for lbl in dimension.labels if lbl != ALL_LABEL]
    if not days or any(d is None for d in days) or ALL_LABEL in dimension.labels:
        return None
    return max(days)
