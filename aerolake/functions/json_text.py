"""Strict checks of JSON text.

Spark's JSON functions stop at the end of the first value and ignore what follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_value(text: Column) -> Column:
    # An array closed by the text itself would have the same length in both.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, white space around it aside."""
    return F.json_object_keys(text).isNotNull() & _one_value(text)


def is_json_array(text: Column) -> Column:
    """True when the whole text is one JSON array, white space around it aside."""
    return F.json_array_length(text).isNotNull() & _one_value(text)
