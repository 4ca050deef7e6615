"""Expressions that map values and conditions to string labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(labels: Mapping[str, str], key: Column) -> Column:
    """Look up a key's label in a small static mapping. Unknown keys return null."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in labels.items() for item in pair]), key
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated and in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
