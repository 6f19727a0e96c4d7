"""The catalog of tracked videos, with their categories and processing order."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, pandas_udf, posexplode

from threadtone.functions.sql import exprs
from threadtone.operators.ranking import with_row_number

_BLOCK_FIELDS = "category string, videos array<struct<video_id: string>>"
SCHEMA = f"block_no bigint, {_BLOCK_FIELDS}"


def read_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML file or directory in the format ``categories: {name: [{video_id: ...}, ...]}``.

    Category blocks are numbered across all files in path order. Requires PyYAML on the executors.
    """

    @pandas_udf("string")
    def yaml_to_json_udf(texts: pd.Series) -> pd.Series:
        import yaml

        def yaml_to_json(text: str) -> str:
            categories = (yaml.safe_load(text) or {}).get("categories") or {}
            records = [
                {"category": name, "videos": videos}
                for name, videos in categories.items()
            ]
            return json.dumps(records, default=str)

        return texts.map(yaml_to_json)

    parsed = from_json(
        yaml_to_json_udf("value"),
        f"array<struct<{_BLOCK_FIELDS}>>",
        {"mode": "FAILFAST"},
    )
    files = spark.read.text(path, wholetext=True)
    blocks = files.select(
        "_metadata.file_path", posexplode(parsed).alias("place", "block")
    )
    numbered = with_row_number(blocks, [], ["file_path", "place"], "block_no")
    return numbered.select("block_no", "block.*")


def listed_videos(catalog: DataFrame) -> DataFrame:
    """Deduplicate videos, keeping the first entry's ``block_no``, ``place`` and ``category``."""
    return (
        catalog.selectExpr("*", "posexplode(videos.video_id) AS (place, video_id)")
        .where("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            *exprs(
                listing="min(struct(block_no, place, category))", listings="count(*)"
            )
        )
        .selectExpr("video_id", "listing.*", "listings")
    )


def numbered_videos(catalog: DataFrame) -> DataFrame:
    """Return the catalog's videos with ``list_no``, their 1-based processing order."""
    numbered = with_row_number(
        listed_videos(catalog), [], ["block_no", "place"], "list_no"
    )
    return numbered.select("video_id", "category", "list_no", "listings")
