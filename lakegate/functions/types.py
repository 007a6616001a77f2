"""Declared column lists as Spark schemas, without needing a running session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "float": T.FloatType(), "smallint": T.ShortType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a simple type name such as ``int`` or ``decimal(38,9)``."""
    name = name.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array<(.+)>", name)
    if m:
        return T.ArrayType(spark_type(m.group(1)))
    return _SIMPLE[name]


def schema(columns) -> T.StructType:
    """StructType from ``[(name, type_name), ...]``."""
    return T.StructType([T.StructField(n, spark_type(t)) for n, t in columns])
