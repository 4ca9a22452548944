"""Literal expressions for nested types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_lit(value: list | dict, data_type: str) -> Column:
    """Build a literal of the given type from nested lists and dicts, which ``lit`` does not support."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
