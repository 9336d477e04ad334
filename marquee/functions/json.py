"""JSON decoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_value(body: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing before or after it."""
    inside = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce(inside == 1, F.lit(False))


def is_string(body: Column, path: str) -> Column:
    """True when the value at a path of a JSON text is a string."""
    value = F.try_variant_get(F.try_parse_json(body), path, "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def decode_once(parsed: Column) -> Column:
    """Yield the decoded body as a one-row generator output.

    Filters on a projected ``from_json`` are pushed below the projection by
    substituting the expression, which decodes every body once per field
    the filter reads.  Predicates never cross a generator, so decoding
    through a one-element ``explode`` keeps it to one decode per body.
    """
    return F.explode(F.array(parsed))
