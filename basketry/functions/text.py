"""Column expressions that render rows as the comma-joined text lines of a report.

The line format is the one a Python program gets from ``",".join(str(v) ...)``:
lists print as ``['a', 'b']`` and doubles print as Python's shortest round-trip
text (``0.75``, ``1e-05``).  Lists and joins stay JVM-side; only the double-to-text
step runs in Python, as an Arrow-batched pandas UDF, because the JVM's own double
formatting differs from Python's.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def list_text(items: Column | str) -> Column:
    """Render an array of strings as Python list text: ``['a', 'b']``; ``[]`` when empty."""
    col = F.col(items) if isinstance(items, str) else items
    quoted = F.transform(col, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


@pandas_udf(T.StringType())
def _python_list_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else str(list(v)))


def python_list_text(items: Column | str) -> Column:
    """Render an array of strings exactly as Python prints a list of them.

    Differs from ``list_text`` for items with quotes, backslashes or characters that
    Python escapes; only lists that hold such an item are sent to Python.
    """
    col = F.col(items) if isinstance(items, str) else items
    plain = F.forall(col, lambda x: x.isNotNull() & ~x.rlike(r"[^\x20-\x7E\p{L}]|['\\]"))
    return F.coalesce(F.when(plain, list_text(col)), _python_list_text(F.when(~plain, col)))


@pandas_udf(T.StringType())
def _python_float_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def float_text(value: Column | str) -> Column:
    """Render a double as Python's ``repr`` does: the shortest text that reads back exactly."""
    col = F.col(value) if isinstance(value, str) else value
    return _python_float_text(col.cast("double"))


def join_line(*parts: Column) -> Column:
    """Join already-rendered text cells with ``,``, the report line separator."""
    return F.concat_ws(",", *parts)


def python_text(col: Column, dtype: T.DataType) -> Column:
    """Render one value of type ``dtype`` as Python's ``str()`` prints it.

    Strings print as they are, integers in decimal, doubles as ``repr``, booleans
    as ``True``/``False``, nulls as ``None`` and arrays as list text with each
    element rendered the same way (strings in single quotes).  Other types raise
    ``TypeError``.
    """
    if isinstance(dtype, T.StringType):
        text = col
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        text = col.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = float_text(col)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        if isinstance(inner, T.StringType):
            return F.when(col.isNull(), F.lit("None")).otherwise(python_list_text(col))
        if isinstance(inner, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
            parts = F.transform(col, lambda x: python_text(x, inner))
        else:
            raise TypeError(f"cannot render arrays of {inner.simpleString()}")
        text = F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))
    else:
        raise TypeError(f"cannot render {dtype.simpleString()}")
    return F.when(col.isNull(), F.lit("None")).otherwise(text)


def render_rows(df) -> Column:
    """One text line per row: every column rendered as Python prints it, joined by ``,``."""
    return join_line(*[python_text(F.col(f.name), f.dataType) for f in df.schema.fields])
