"""Multi-column predicates and sort keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last.

    ``F.min(nulls_last("a", "b"))`` returns a group's first row with its column names preserved.
    Unlike a window function, this allows partial aggregation before the shuffle.
    """
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"no_{column}"), F.col(column)]
    return F.struct(*fields)
