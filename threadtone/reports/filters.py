"""The dashboard's category and sentiment filters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.operators.ranking import with_row_number

ALL = "All"
FILTER_COLUMNS = ("category_filter", "label_filter")


def apply_filters(
    scored: DataFrame, category: str = ALL, label: str = ALL
) -> DataFrame:
    """Filter comments by exact category and label. 'All' disables a filter."""
    for column, choice in (("category", category), ("sentiment_label", label)):
        if choice != ALL:
            scored = scored.filter(scored[column] == choice)
    return scored


def filter_choices_expr(column: str) -> str:
    """Build a SQL generator expression that emits each filter choice matching ``column``."""
    return f"explode(IF({column} != '{ALL}', array('{ALL}', {column}), array('{ALL}')))"


def explode_filter_choices(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching ``FILTER_COLUMNS`` combination (at most four)."""
    by_category = df.selectExpr(
        "*", f"{filter_choices_expr('category')} AS category_filter"
    )
    return by_category.selectExpr(
        "*", f"{filter_choices_expr('sentiment_label')} AS label_filter"
    )


def filter_values(scored: DataFrame) -> DataFrame:
    """List each filter's choices: 'All' at index 0, then the distinct values in ascending order."""
    distinct_choices = (
        scored.selectExpr(
            "stack(2, 'category', category, 'sentiment', sentiment_label) AS (filter_name, choice)"
        )
        .filter(f"choice != '{ALL}'")
        .distinct()
    )
    numbered = with_row_number(
        distinct_choices, ["filter_name"], ["choice"], "choice_no"
    )
    default_choices = scored.sparkSession.sql(
        f"VALUES ('category', 0, '{ALL}'), ('sentiment', 0, '{ALL}')"
    )
    return numbered.selectExpr("filter_name", "int(choice_no)", "choice").union(
        default_choices
    )
