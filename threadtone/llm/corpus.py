"""Keying a corpus, adding results to it, and choosing the rows that a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from threadtone.functions.sql import exprs
from threadtone.operators.ranking import top_k
from threadtone.runtime import checkpoint

# No text may use more than this share of a sample's bytes, so that none crowds out the others.
_MAX_TEXT_FRACTION = 0.25


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that is never null and differs unless a row is repeated."""
    return F.struct(col(doc_id).alias("doc_id"), F.hash(text).alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Each ``text`` with its ``row`` key."""
    return docs.select(row_key().alias("row"), "text")


def row_key_ddl(rows: DataFrame) -> str:
    """The ``row`` key as part of a schema; its type follows that of the ids."""
    return f"row {rows.schema['row'].dataType.simpleString()}"


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the columns of ``results``, which has at most one row per ``row`` key; else nulls."""
    key = temp_column_name(docs)
    results = results.withColumnRenamed("row", key)
    # With the key as a column of its own, a text that nobody selects stays out of the shuffle.
    keyed = docs.drop(*results.columns).withColumn(key, row_key())
    return keyed.join(results, key, "left").drop(key)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of the distinct ``row`` keys."""
    key = temp_column_name(docs)
    keyed = docs.withColumn(key, row_key())
    chosen = keyed.join(keys.select(col("row").alias(key)), key, "left_semi")
    return chosen.dropDuplicates([key]).drop(key)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct, which is computed once, as columns."""
    name = temp_column_name(rows)
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def temp_column_name(rows: DataFrame) -> str:
    """A name for a working column; it is longer than any in use."""
    return "_" * (1 + max(map(len, rows.columns)))


def binary_labels(labels: DataFrame) -> DataFrame:
    """One ``label`` per ``doc_id``. Nulls, values but 0 and 1, and ids with both are left out."""
    known = labels.selectExpr("doc_id", "try_cast(label AS DOUBLE) AS label")
    verdicts = known.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    agreed = verdicts.agg(*exprs(label="avg(label)")).filter("label IN (0, 1)")
    return agreed.selectExpr("doc_id", "int(label) AS label")


def bottom_k_sample(rows: DataFrame, count: int, by: tuple = ()) -> DataFrame:
    """The ``count`` rows with the lowest ``draw``, a 64-bit hash, overall or in a few groups.

    Hashes are uniform, so all but about twice as many can be ruled out before any task sorts them.
    """
    rows = checkpoint(rows)
    share = f"{2 * count + 100} / greatest(count(*), 1)"
    limits = rows.groupBy(*by).agg(*exprs(highest=f"(2 * {share} - 1) * pow(2, 63)"))
    if by:
        limited = rows.join(broadcast(limits), list(by))
    else:
        limited = rows.withColumn("highest", lit(limits.first().highest))
    likely = limited.filter("draw <= highest").drop("highest")
    return top_k(likely, count, list(by), ["draw"], "place").drop("place")


def sample_texts(
    docs: DataFrame, rows: int, total_bytes: int, by: tuple = ()
) -> DataFrame:
    """Distinct whole texts, at most ``rows`` and ``total_bytes`` for each value of ``by``.

    The texts with the lowest hashes are taken, so the sample is independent of ids, copies and
    partitioning. Only hashes and sizes are ranked; the caller bounds the number of ``by`` values.
    """
    keys = [*by, "draw", "bytes"]
    texts = docs.select(
        *by, "text", *exprs(draw="xxhash64(text)", bytes="octet_length(text)")
    )
    fitting = col("bytes").between(1, _MAX_TEXT_FRACTION * total_bytes)
    draws = texts.select(*keys).filter(fitting).distinct()
    in_order = Window.partitionBy(*by or [lit(0)]).orderBy("draw", "bytes")
    first = bottom_k_sample(draws, rows, by)
    chosen = first.withColumn("used", F.sum("bytes").over(in_order)).filter(
        f"used <= {total_bytes}"
    )
    return (
        texts.join(broadcast(chosen), keys, "left_semi").select(*by, "text").distinct()
    )
