"""Label rows by the conditions they match."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names whose condition is true. Explode it for one row per match."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
