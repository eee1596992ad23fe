"""Rules for Python-style quasi-JSON text.

Payload text written by Python's ``str()`` of dicts uses single quotes and
``None`` / ``True`` / ``False``, and values may hold apostrophes
(``d'agua``). Repair is best-effort and only rewrites *structural* tokens:

* a single quote opening a key or value (after ``{``, ``[``, ``,`` or ``:``)
  or closing one (before ``:``, ``,``, ``}`` or ``]``) becomes ``"``;
* ``None``, ``True``, ``False`` in value position become JSON literals;
* a double quote or backslash inside a value is escaped;
* an apostrophe inside a word stays as it is.

Strict parsing of Python literals (``python_records``) runs
``ast.literal_eval`` on each text inside an Arrow-batched pandas UDF: the
only exact parser of that grammar, applied per row as a small helper.
"""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word characters: letters, digits and underscore (Unicode-aware).
_WORD = r"[\p{L}\p{N}_]"

# Python literals in value position
LITERAL_RULES: list[tuple[str, str]] = [
    (r"(?<=[:\[,])(\s*)None(?=\s*[,}\]])", "$1null"),
    (r"(?<=[:\[,])(\s*)True(?=\s*[,}\]])", "$1true"),
    (r"(?<=[:\[,])(\s*)False(?=\s*[,}\]])", "$1false"),
]

QUOTE_RULES: list[tuple[str, str]] = [
    # escape existing backslashes and double quotes so they survive as text
    (r"\\", r"\\\\"),
    (r"\"", "\\\\\""),
    # quotes that open a key or value
    (r"(?<=[{\[,:])(\s*)'", "$1\""),
    # quotes that close a key or value
    (r"'(?=\s*[:,}\]])", "\""),
]

# Whole-word literal cleanup followed by collapsing runs of single quotes.
CLEANUP_RULES: list[tuple[str, str]] = [
    (rf"(?<!{_WORD})None(?!{_WORD})", "null"),
    (rf"(?<!{_WORD})True(?!{_WORD})", "true"),
    (rf"(?<!{_WORD})False(?!{_WORD})", "false"),
    (r"'{2,}", "'"),
]

# Python workers get this module's code inside the pickled tasks, so they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replace_chain(text: str | Column, rules: list[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, each to every match."""
    c = F.col(text) if isinstance(text, str) else text
    for pattern, repl in rules:
        c = F.regexp_replace(c, pattern, repl)
    return c


def repaired_records(text: str | Column, element: str) -> Column:
    """Python-style record text as an array of ``element``; null if it can't be repaired.

    Text whose quotes already pair up is read as it is; only other text has its
    quotes rewritten.
    """
    literals = F.trim(replace_chain(text, LITERAL_RULES))

    def parsed(fixed: Column) -> Column:
        listed = F.when(fixed.startswith("["), fixed).otherwise(F.concat(F.lit("["), fixed, F.lit("]")))
        return F.from_json(listed, f"array<{element}>")

    return F.coalesce(parsed(literals), parsed(replace_chain(literals, QUOTE_RULES)))


RECORD_FIELDS = ["nome", "cidade", "comentario"]

RECORDS_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("records", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS]))),
])


def _as_text(v: str | bool | None) -> str | None:
    return str(v).lower() if isinstance(v, bool) else v


def _is_record(item: object) -> bool:
    """A dict of text keys whose values are text, None, True or False."""
    return isinstance(item, dict) and all(
        isinstance(k, str) and (v is None or isinstance(v, (str, bool))) for k, v in item.items())


def parse_python_records(text: str | None, fields: list[str] = RECORD_FIELDS) -> dict:
    """One text -> ``{"valid", "records"}`` (records: list of field dicts)."""
    if text is None:
        return {"valid": False, "records": None}
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return {"valid": False, "records": None}
    if value is None:
        items = []
    elif isinstance(value, dict):
        items = [value]
    elif isinstance(value, list) or (isinstance(value, tuple) and value):
        items = list(value)
    else:
        return {"valid": False, "records": None}
    if not all(map(_is_record, items)):
        return {"valid": False, "records": None}
    return {"valid": True, "records": [{f: _as_text(item.get(f)) for f in fields} for item in items]}


@F.pandas_udf(RECORDS_TYPE)
def python_records(texts: pd.Series) -> pd.DataFrame:
    parsed = [parse_python_records(t if isinstance(t, str) else None) for t in texts]
    return pd.DataFrame({"valid": [p["valid"] for p in parsed], "records": [p["records"] for p in parsed]})
