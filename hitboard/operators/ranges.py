"""Point-in-range lookup over nested and overlapping ranges, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize


def lookup_best_range(
    points: DataFrame, position_column: str, ranges: DataFrame, bits: int
) -> DataFrame:
    """Add to distinct ``points`` the minimum ``choice`` of the ranges that contain ``position_column``.

    ``ranges`` has the inclusive bounds ``low`` and ``high`` and an orderable ``choice``; positions
    must be between 0 and 2**bits - 1. A point outside all ranges gets null.

    Each range is decomposed into aligned cells whose sizes are powers of two, like the CIDR prefixes
    of an address range, and each cell keeps its minimum ``choice``. A point then probes one cell per
    distinct cell size, however deeply the ranges nest.
    """
    levels = explode(sequence(lit(0), lit(bits))).alias("_level")
    cell_bounds = (
        ranges.select(
            greatest("low", lit(0)).alias("low"),
            least("high", lit(2**bits - 1)).alias("high"),
            "choice",
        )
        .filter("low <= high")
        .select("*", levels)
        .selectExpr(
            "choice",
            "_level",
            "shiftright(low - 1, _level) + 1 AS first",
            "shiftright(high + 1, _level) - 1 AS last",
        )
        .filter("first <= last")
    )
    # Keep only cells whose sibling is not fully inside the range; the parent level covers the rest.
    boundary_cells = expr(
        "array_compact(array(if(first % 2 = 1, first, NULL), if(last % 2 = 0, last, NULL)))"
    )
    cells = materialize(
        cell_bounds.select("_level", explode(boundary_cells).alias("_cell"), "choice")
        .groupBy("_level", "_cell")
        .agg(F.min("choice").alias("choice"))
    )
    # Always probe level 0 so that unmatched points are retained.
    probe_levels = sorted({0, *cells.agg(collect_set("_level")).first()[0]})
    probes = points.select("*", explode(lit(probe_levels)).alias("_level"))
    probes = probes.withColumn(
        "_cell", call_function("shiftright", position_column, "_level")
    )
    return (
        lookup_join(probes, cells, ["_level", "_cell"], "left")
        .filter(col("choice").isNotNull() | (col("_level") == 0))
        .groupBy(*points.columns)
        .agg(F.min("choice").alias("choice"))
    )
