"""Pattern matching on scopes (line, branch, sub-branch, product), where '' is a wildcard."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.logic import all_of
from tallybook.functions.text import null_to_empty


def matches_scope(pattern: Column, columns: Iterable[str]) -> Column:
    """Return true if every pattern field is '' or equals the column of the same name."""
    return all_of(
        (pattern[name] == "") | (pattern[name] == F.col(name)) for name in columns
    )


def matching_scope_patterns(columns: Sequence[str]) -> Column:
    """Return an array of all patterns that match the row, for use as equi-join keys."""
    choices = [
        (null_to_empty(name).alias(name), F.lit("").alias(name)) for name in columns
    ]
    return F.array_distinct(
        F.array(*[F.struct(*fields) for fields in product(*choices)])
    )
