"""Reading the ``rewards`` field of a rewards-feed response.

The reward is the top-level ``rewards`` field of a valid JSON body when it is
a number, or a string whose text is one, with white space around it allowed;
anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number as JSON or plain text writes it; no type suffixes, hexadecimals, NaN or infinity.
NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_json(body) -> Column:
    """True when the whole body is one JSON value.

    Spark's readers stop after the first value, so the body is read as the
    elements of a list, alone and before another element: only a single
    whole value gives one and two.  They also take single quotes for double
    ones, so each is replaced by a character that JSON allows in a string and
    nowhere else.
    """
    text = F.translate(_col(body), "'", "?")
    alone, followed = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit("["), text, F.lit(",0]"))
    return F.coalesce((F.json_array_length(alone) == 1) & (F.json_array_length(followed) == 2), F.lit(False))


def reward_value(body) -> Column:
    """The top-level ``rewards`` value as a double, or NULL."""
    text = F.get_json_object(_col(body), "$.rewards")
    return F.when(valid_json(body) & text.rlike(NUMBER), F.trim(text).try_cast("double"))
