"""Column casts: strict, null-on-failure, element-wise for arrays, and booleans as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from lakegate.functions.types import spark_type


def cast(c: Column, to, safe: bool = False) -> Column:
    """Strict cast (fails the job on bad text under ANSI mode) or, with ``safe``, null on failure."""
    target = to if isinstance(to, DataType) else spark_type(to)
    return c.try_cast(target) if safe else c.cast(target)


def cast_elements(c: Column, to, safe: bool = True) -> Column:
    """Cast each element of an array column."""
    target = to if isinstance(to, DataType) else spark_type(to)
    return F.transform(c, lambda x: x.try_cast(target) if safe else x.cast(target))


def bool_to_text(c: Column) -> Column:
    """'true' / 'false' text for a boolean, null stays null."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c, "true").otherwise("false")


def cast_columns(df: DataFrame, types: dict, safe: bool = False) -> DataFrame:
    """Cast the named columns; arrays cast element-wise."""
    cols = {}
    for name, t in types.items():
        target = t if isinstance(t, DataType) else spark_type(t)
        if isinstance(target, ArrayType):
            cols[name] = cast_elements(F.col(name), target.elementType, safe)
        else:
            cols[name] = cast(F.col(name), target, safe)
    return df.withColumns(cols)
