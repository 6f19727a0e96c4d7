"""Join helpers that broadcast based on measured size and salt hot keys to handle skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from threadtone.functions.sql import exprs
from threadtone.runtime import checkpoint

BROADCAST_BYTES_SETTING = "spark.threadtone.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.threadtone.rowsPerSalt"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 << 20, ROWS_PER_SALT_SETTING: 1_000_000}

_ROW_OVERHEAD_BYTES = 48
# A key outside the N most frequent has less than 1/N of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check if it is small enough to broadcast. It should be cheap to reread."""
    size_expr = f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return (df.selectExpr(size_expr).first()[0] or 0) <= _get_setting(
        df, BROADCAST_BYTES_SETTING
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: list[str]) -> DataFrame:
    """Return rows whose key is in ``other_df``, broadcasting small key sets to avoid a shuffle."""
    keys_df = other_df.select(*on)
    return df.join(
        broadcast(keys_df) if fits_broadcast(keys_df) else keys_df, on, "left_semi"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: list[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its row count,
    and only the lookup rows of hot keys are replicated. ``salt_by`` lists columns that vary within
    a key; hashing them keeps the salts deterministic across task retries.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    counts_df = df.groupBy(*on).agg(*exprs(size="count(*)"))
    return _join_salted(df, lookup_df, counts_df, on, salt_by, how)


def join_groups(
    df: DataFrame, groups_df: DataFrame, on: list[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its own aggregate, whose ``size`` column is the row count per key.

    The aggregate grows with the input, so it is always shuffled. Hot keys are salted as in
    ``join_lookup``, without recounting the rows.
    """
    groups_df = checkpoint(groups_df)
    return _join_salted(df, groups_df, groups_df, on, salt_by, how)


def _join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    counts_df: DataFrame,
    on: list[str],
    salt_by: str,
    how: str,
) -> DataFrame:
    num_salts_expr = f"int(ceil(size / {_get_setting(df, ROWS_PER_SALT_SETTING)}))"
    hot_keys_df = counts_df.select(*on, *exprs(_salts=num_salts_expr)).filter(
        "_salts > 1"
    )
    hot_keys_df = broadcast(
        checkpoint(hot_keys_df.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side_df.join(hot_keys_df, on, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    salted_df = add_salt(df, f"pmod(hash({salt_by}), coalesce(_salts, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _get_setting(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))
