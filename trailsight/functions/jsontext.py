"""Strict tests of JSON texts.

Spark's JSON functions read the first value of a text and ignore whatever follows it. These tests also
reject a text with anything after its value, so that no data after it is dropped unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_value(text: Column) -> Column:
    """The text stays one value wherever a value may stand: in a list and in an object."""
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    return in_list & in_object


def is_json_object(text: Column) -> Column:
    """True if the text is exactly one JSON object; false for null."""
    return F.coalesce(F.json_object_keys(text).isNotNull() & _one_value(text), F.lit(False))


def is_json_document(text: Column) -> Column:
    """True if the text is exactly one JSON object or array; false for null."""
    return is_json_object(text) | is_json_array(text)


def is_json_array(text: Column) -> Column:
    """True if the text is exactly one JSON array; false for null."""
    return F.coalesce(F.json_array_length(text).isNotNull() & _one_value(text), F.lit(False))
