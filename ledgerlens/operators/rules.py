"""Cleaning and transformation rules of the snapshot contract.

A contract lists rules in order; each rule is a DataFrame -> DataFrame step
and later rules see earlier results::

    {"sanitization":    {"remove_nulls": [col, ...],
                         "include_only": {col: [value, ...]},
                         "exclude":      {col: [value, ...]}},
     "transformations": {"rename":       {old: new},
                         "cast":         {col: spark_type},
                         "case_when":    {col: {label: condition, ..., "else": label}},
                         "extract_dayofweek": {src: dst}}}

Semantics worth knowing:

* ``remove_nulls`` keeps NaN (only nulls are dropped).
* ``include_only`` and ``exclude`` drop nulls in the column: a null is not
  known to be inside (or outside) the list.
* ``case_when`` takes the first matching condition; without ``else`` an
  unmatched row gets null. Conditions are SQL text or Columns; labels are
  literals, never spliced into SQL.
* ``cast`` turns unparseable values into null (``try_cast``) unless
  ``strict=True``.
* An unknown rule raises ``ValueError``; an empty list does nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remove_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    if not columns:
        return df
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def include_only(df: DataFrame, allowed: Mapping[str, list]) -> DataFrame:
    for c, values in allowed.items():
        df = df.where(F.col(c).isin(list(values)))
    return df


def exclude(df: DataFrame, denied: Mapping[str, list]) -> DataFrame:
    for c, values in denied.items():
        df = df.where(~F.col(c).isin(list(values)))
    return df


def rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    present = {old: new for old, new in names.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast(df: DataFrame, types: Mapping[str, str], *, strict: bool = False) -> DataFrame:
    if not types:
        return df
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


# The text forms that a contract's types accept, spaces around them aside.
TEXT_FORMS = {
    "decimal": r"[+-]?\d+(\.\d+)?",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "date": r"\d{4}-\d{2}-\d{2}",
    "timestamp": r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?",
}


def cast_texts(df: DataFrame, types: Mapping[str, str], lost: str, offset: str = "-03:00") -> DataFrame:
    """Cast text columns by strict forms and list in ``lost`` the columns whose text became null.

    Text of another form or out of the type's range becomes null and never fails the
    job. Decimals round half away from zero. A time without an offset is taken at
    ``offset``, whatever the session's time zone. A missing column or an unknown type
    raises ``ValueError`` before anything is read.
    """
    missing = [c for c in types if c not in df.columns]
    unknown = [t for t in types.values() if t.split("(")[0] not in TEXT_FORMS]
    if missing or unknown:
        raise ValueError(f"cast names missing columns {missing} or unknown types {unknown}")

    def typed(column: str, kind: str) -> Column:
        text = F.btrim(F.col(column))
        value = text
        if kind == "timestamp":
            value = F.when(text.rlike(r":\d{2}(\.\d+)?$") & ~text.rlike(r"[+-]\d{2}:\d{2}$"), F.concat(text, F.lit(offset))).otherwise(text)
        return F.when(text.rlike(f"^{TEXT_FORMS[kind.split('(')[0]]}$"), value.try_cast(kind))

    # Both the values and the list come from one projection, so every cast runs on the text.
    cast_columns = {c: typed(c, t) for c, t in types.items()}
    losses = F.filter(F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in cast_columns.items()]),
                      lambda name: name.isNotNull())
    return df.select(*[cast_columns[c].alias(c) if c in types else F.col(c) for c in df.columns], losses.alias(lost))


def case_when_column(conditions: Mapping[str, str | Column]) -> Column:
    """First matching condition wins; ``else`` (if present) labels the rest."""
    branches = [(label, cond) for label, cond in conditions.items() if label != "else"]
    if not branches:
        raise ValueError("case_when needs at least one condition")
    out = None
    for label, cond in branches:
        c = F.expr(cond) if isinstance(cond, str) else cond
        out = F.when(c, F.lit(label)) if out is None else out.when(c, F.lit(label))
    if "else" in conditions:
        out = out.otherwise(F.lit(conditions["else"]))
    return out


def case_when(df: DataFrame, rules: Mapping[str, Mapping[str, str | Column]]) -> DataFrame:
    return df.withColumns({col: case_when_column(conds) for col, conds in rules.items()})


def extract_dayofweek(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Weekday number, 1 = Sunday .. 7 = Saturday, of each source column's date."""
    return df.withColumns(
        {dst: F.dayofweek(F.col(src).try_cast("timestamp_ntz")) for src, dst in columns.items()}
    )


SANITIZERS: dict[str, Callable[[DataFrame, object], DataFrame]] = {
    "remove_nulls": remove_nulls,
    "include_only": include_only,
    "exclude": exclude,
}

TRANSFORMERS: dict[str, Callable[[DataFrame, object], DataFrame]] = {
    "rename": rename,
    "cast": cast,
    "case_when": case_when,
    "extract_dayofweek": extract_dayofweek,
}


def _apply(df: DataFrame, rules: Mapping[str, object], table: Mapping[str, Callable], what: str) -> DataFrame:
    for name, arg in (rules or {}).items():
        step = table.get(name)
        if step is None:
            raise ValueError(f"unknown {what} rule {name!r}; known: {sorted(table)}")
        df = step(df, arg)
    return df


def sanitize(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Apply sanitization rules in contract order."""
    return _apply(df, rules, SANITIZERS, "sanitization")


def transform(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Apply transformation rules in contract order."""
    return _apply(df, rules, TRANSFORMERS, "transformation")


def referenced_columns(contract: Mapping[str, object]) -> set[str]:
    """Input columns that a contract names explicitly (for an up-front check)."""
    cols: set[str] = set()
    san = contract.get("sanitization") or {}
    cols.update(san.get("remove_nulls") or [])
    cols.update((san.get("include_only") or {}).keys())
    cols.update((san.get("exclude") or {}).keys())
    tr = contract.get("transformations") or {}
    renamed = dict(tr.get("rename") or {})
    cols.update(renamed.keys())
    produced = set(renamed.values())
    produced.update((tr.get("case_when") or {}).keys())
    produced.update((tr.get("extract_dayofweek") or {}).values())
    cols.update(c for c in (tr.get("cast") or {}) if c not in produced)
    cols.update(c for c in (tr.get("extract_dayofweek") or {}) if c not in produced)
    return cols


def check_columns(df: DataFrame, contract: Mapping[str, object]) -> None:
    """Raise ``ValueError`` naming every contract column missing from ``df``."""
    missing = sorted(referenced_columns(contract) - set(df.columns))
    if missing:
        raise ValueError(f"contract names columns missing from the input: {missing}")


def date_partition_key(df: DataFrame, year: str = "ano", month: str = "mes", day: str = "dia",
                       out: str = "anomesdia") -> DataFrame:
    """``yyyy-MM-dd`` from unpadded year, month and day parts; null if any part is null."""
    def part(c: str, width: int) -> Column:
        return F.lpad(F.col(c).cast("string"), width, "0")

    return df.withColumn(out, F.concat(part(year, 4), F.lit("-"), part(month, 2), F.lit("-"), part(day, 2)))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """``union_by_name`` with each distinct row kept once."""
    return union_by_name(frames).distinct()
