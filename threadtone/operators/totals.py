"""Add grand totals to aggregated data, as columns or as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs, literals
from threadtone.runtime import checkpoint


def with_global_aggregate(df: DataFrame, output_col: str, agg_expr: str) -> DataFrame:
    """Add a global aggregate to every row, without using an unpartitioned window."""
    df = checkpoint(df)
    return df.withColumn(output_col, df.selectExpr(agg_expr).scalar())


def aggregate_cube(
    df: DataFrame, dimensions: dict[str, str], **measures: str
) -> DataFrame:
    """Compute a cube over two dimensions, with a grand total row even for empty input.

    ``dimensions`` maps the two columns to their labels in the added ``grain`` column. ``df`` is
    scanned twice and should be small or checkpointed.
    """
    first_dim, second_dim = dimensions.values()
    grain_expr = f"array({literals([f'{first_dim}_{second_dim}', first_dim, second_dim])})[int(grouping_id())]"
    grouping_sets = [list(dimensions), *([column] for column in dimensions)]
    grouped_df = df.groupingSets(grouping_sets, *dimensions).agg(
        *exprs(grain=grain_expr, **measures)
    )
    grand_total = df.agg(*exprs(grain="'total'", **measures))
    return grouped_df.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *dimensions, *measures
    )
