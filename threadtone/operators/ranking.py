"""Top-k, row numbering and exact order statistics that never shuffle a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id

from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint


def top_k(
    df: DataFrame,
    k: int,
    group_cols: list[str],
    order_cols: list[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, ranked from 1 in ``rank_col``.

    In both cases Spark limits each task to its local top ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    if not group_cols:
        return df.orderBy(*order_cols).limit(k).withColumn(rank_col, row_number)
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def with_row_number(
    df: DataFrame, group_cols: list[str], order_cols: list[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``total``."""
    counted_df = with_running_sum(df, group_cols, order_cols, "1")
    return counted_df.withColumn(output_col, expr("before + 1")).drop("before")


def with_running_sum(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value_expr: str
) -> DataFrame:
    """Add the sum of ``value_expr`` over a group's preceding rows (``before``) and all its rows (``total``)."""
    return _scan(
        df,
        group_cols,
        order_cols,
        value_expr,
        "sum",
        "coalesce({}, 0) + coalesce({}, 0)",
    )


def with_running_max(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value_expr: str
) -> DataFrame:
    """Add the max of ``value_expr`` over a group's preceding rows (``before``) and all its rows (``total``)."""
    return _scan(df, group_cols, order_cols, value_expr, "max", "greatest({}, {})")


def _scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_expr: str,
    agg_func: str,
    merge_template: str,
) -> DataFrame:
    """Compute a running aggregate over groups of any size. Group keys must not be null.

    Range partitioning splits the sorted rows evenly, so a large group spans many partitions. Each
    partition computes a local window aggregate and merges in an offset from the group's preceding
    partitions. At most two groups cross a partition's boundaries, which limits the broadcast
    offsets to two rows per partition.
    """

    def build_window_exprs(
        input_expr: str, partition_cols: list[str], sort_cols: list[str]
    ) -> tuple[str, str]:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        preceding_frame = f"ORDER BY {', '.join(sort_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"{agg_func}({input_expr}) OVER ({partition_clause} {preceding_frame})",
            f"{agg_func}({input_expr}) OVER ({partition_clause})",
        )

    partition_keys = ["_piece", *group_cols]
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_piece", spark_partition_id()
        )
    )
    offset_expr, group_total_expr = build_window_exprs("_part", group_cols, ["_piece"])
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*exprs(_part=f"{agg_func}({value_expr})"))
        .select(*partition_keys, *exprs(_carried=offset_expr, _total=group_total_expr))
        .withColumn("_pieces", count("*").over(Window.partitionBy(*group_cols)))
        .filter("_pieces > 1")
    )
    preceding_expr, partition_total_expr = build_window_exprs(
        value_expr, partition_keys, order_cols
    )
    return partitioned_df.join(broadcast(offsets), partition_keys, "left").selectExpr(
        *df.columns,
        f"{merge_template.format('_carried', preceding_expr)} AS before",
        f"coalesce(_total, {partition_total_expr}) AS total",
    )


def histogram(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, for computing exact quantiles.

    ``frequency`` counts the rows with that value, ``before`` those with a smaller value, and
    ``total`` those with any non-null value.
    """
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    counts = non_null_df.groupBy(*group_cols, value_col).agg(
        *exprs(frequency="count(*)")
    )
    return with_running_sum(counts, group_cols, [value_col], "frequency")


def value_at_rank(value_col: str, rank_expr: str) -> str:
    """Build a SQL aggregate over a ``histogram`` that returns the value at a 1-based rank."""
    return f"min({value_col}) FILTER (WHERE before + frequency >= {rank_expr})"


def with_mean_rank(
    df: DataFrame, group_cols: list[str], value_col: str, salt_col: str
) -> DataFrame:
    """Add ``mean_rank``, the rank of ``value_col`` within its group, with tied ranks averaged."""
    ranks = histogram(df, group_cols, value_col).select(
        *group_cols, value_col, *exprs(mean_rank="before + (frequency + 1) / 2")
    )
    return join_lookup(df, ranks, [*group_cols, value_col], salt_col)
