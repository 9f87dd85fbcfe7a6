"""As-of join: to each row of one table, the newest earlier row of another with the same key.

Written as a join by key and a time range, a frequent key pairs all its rows with all of
its partners. Instead both sides are put in one order, per key by time, and the newest
partner so far is a running maximum (see ``eddy.operators.prefix``), so the work is that
of sorting, and a frequent key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.prefix import ROWS_PER_PART, Running, running_aggregates


def join_newest_before(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: list[str],
    time: str,
    rank: list[str],
    within: str,
    name: str = "match",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add the struct ``name`` to every row of ``left``: the newest row of ``right`` with equal keys.

    A partner is at most ``within`` older than the row and not newer; of partners at one time
    the greatest in the columns ``rank`` counts. Without a partner the struct is null. No row of
    ``left`` is lost or repeated. Rows without a key or time belong in neither table.
    """
    others = [column for column in right.columns if column not in (*keys, time, *rank)]
    match = F.struct(time, *rank, *others)
    row = F.struct(*left.columns)
    none = lambda frame, column: F.lit(None).cast(frame.select(column.alias("c")).schema["c"].dataType)
    partners = right.select(*keys, time, F.lit(0).alias("_eddy_side"), match.alias("_eddy_match"), none(left, row).alias("_eddy_row"))
    rows = left.select(*keys, time, F.lit(1).alias("_eddy_side"), none(right, match).alias("_eddy_match"), row.alias("_eddy_row"))
    newest = running_aggregates(
        partners.union(rows),
        keys=keys,
        order=[time, "_eddy_side", "_eddy_match", "_eddy_row"],
        measures=[Running("_eddy_newest", "max", "_eddy_match")],
        rows_per_part=rows_per_part,
    ).where("_eddy_side = 1")
    age = F.unix_micros(time) - F.unix_micros(F.col("_eddy_newest")[time])
    recent = F.when(age <= duration_us(within), F.col("_eddy_newest"))
    return newest.select("_eddy_row.*", recent.alias(name))
