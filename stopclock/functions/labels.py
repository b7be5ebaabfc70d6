"""Display labels and sort order for modes and routes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    length,
    lit,
    ltrim,
    map_from_arrays,
    try_element_at,
    when,
)

from stopclock.functions.arithmetic import ColumnOrName, as_column
from stopclock.functions.parsing import matches

# Display name overrides, keyed by route code.
ROUTE_LABELS = {"Brn": "Brown", "P": "Purple"}


def mode_label(mode: ColumnOrName) -> Column:
    return initcap(mode)


def route_label(route: ColumnOrName) -> Column:
    labels = map_from_arrays(lit(list(ROUTE_LABELS)), lit(list(ROUTE_LABELS.values())))
    return coalesce(try_element_at(labels, as_column(route)), route)


def natural_sort_keys(label: ColumnOrName) -> list[Column]:
    """Return sort keys that order all-digit labels numerically, followed by the rest lexicographically.

    Numeric labels are compared by their significant digits without casting, so long labels cannot overflow.
    """
    digits = when(matches(label, r"\d+"), ltrim(label, lit("0")))
    return [length(digits).asc_nulls_last(), digits, as_column(label)]
