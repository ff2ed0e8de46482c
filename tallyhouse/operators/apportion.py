"""Seat apportionment by highest averages with the divisors 1, 3, 5, ... (Sainte-Laguë)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
)

# Distinct fractions with divisors below a billion differ within the first 18 decimal places.
_FRACTION_SCALE = 10**18


def allocate_highest_averages(
    parties: DataFrame,
    group_cols: Sequence[str],
    name_col: str,
    votes_col: str,
    house_size_col: str,
) -> DataFrame:
    """Allocate each group's ``house_size_col`` seats; return group, name, votes and ``seats``.

    ``parties`` has one row per party list, with positive votes; an electoral threshold keeps their
    number small. Ties between quotients are broken by most votes, then by ascending name.

    With p parties and h seats, the last winning divisor corresponds to an exactly proportional
    allocation of between h - p/2 and h + p/2 seats. Seats below that range are guaranteed, so only
    a few quotients per party are ranked, regardless of the house size.
    """
    group_window = Window.partitionBy(*group_cols)
    vote_share = col(votes_col) / F.sum(votes_col).over(group_window)
    margin = count("*").over(group_window) / 2
    bounded = parties.withColumns(
        {
            "_certain": greatest(
                floor(vote_share * (col(house_size_col) - margin)), lit(0)
            ),
            "_possible": floor(vote_share * (col(house_size_col) + margin)) + 1,
        }
    ).withColumn("_open", col(house_size_col) - F.sum("_certain").over(group_window))

    contested_seats = bounded.withColumn(
        "_seat", explode(sequence(col("_certain") + 1, "_possible"))
    )
    quotient = _exact_quotient(col(votes_col), 2 * col("_seat") - 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), desc(votes_col), name_col)
    )
    return (
        contested_seats.withColumn("_won", rank <= col("_open"))
        .groupBy(*group_cols, name_col, votes_col)
        .agg((F.max("_certain") + count_if("_won")).alias("seats"))
    )


def _exact_quotient(dividend: Column, divisor: Column) -> Column:
    """Return an (integer part, scaled fraction) sort key that avoids floating-point ties."""
    scaled_remainder = (dividend % divisor).cast("decimal(18, 0)") * lit(
        _FRACTION_SCALE
    )
    return struct(
        call_function("div", dividend, divisor),
        call_function("div", scaled_remainder, divisor),
    )
