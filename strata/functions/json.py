"""Strict reading of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def json_object(body: Column, schema: StructType) -> Column:
    """`body` read as `schema` if the whole text is one JSON object, else null.

    Spark's parser stops after the first value. Wrapped in brackets, the text
    must be the only element of an array, so anything after the object makes it
    malformed. There is no limit on the text's length.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(schema))
    only = F.transform(F.array(wrapped), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))  # parses once
    return F.when(body.rlike(r"^\s*\{"), F.get(only, F.lit(0)))


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object; null for a null text."""
    return json_object(body, StructType([StructField("status", StringType())])).isNotNull()
