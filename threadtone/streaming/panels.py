"""Incrementally refresh the dashboard aggregates from changes to the comment table.

Each aggregate records the last table version it processed. A refresh retracts the previous
contributions of comments changed since that version and adds their current ones, so it also picks
up writes from other jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs
from threadtone.project import Project
from threadtone.reports import dashboard
from threadtone.runtime import checkpoint
from threadtone.sources.tables import TableLayout, Table

_CELL_KEY_SCHEMA = (
    "video_id string, category string, sentiment_label string, comment_date date"
)
_PHRASE_KEY_SCHEMA = "category string, sentiment_label string, phrase string"
_STATE_PREFIX = "state-"


def refresh_aggregates(project: Project) -> dashboard.DashboardAggregates:
    """Refresh both aggregates to the latest comment table version seen by this job."""

    def open_view(name: str, columns_ddl: str) -> Table:
        layout = TableLayout(
            f"cell string, {columns_ddl}", key=("cell",), bucketed=True
        )
        return project.table(f"live/{name}", layout)

    comment_view = open_view(
        "comment_tallies", f"{_CELL_KEY_SCHEMA}, comment_count bigint, points bigint"
    )
    phrase_view = open_view(
        "phrase_tallies", f"{_PHRASE_KEY_SCHEMA}, comment_count bigint"
    )
    return dashboard.DashboardAggregates(
        _refresh_view(comment_view, project.comment_table, dashboard.comment_cells),
        _refresh_view(phrase_view, project.comment_table, dashboard.phrase_cells),
    )


def _refresh_view(
    view: Table, comment_table: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        aggregated_df = aggregate(df.filter("sentiment_label IS NOT NULL"))
        signed_measures = {name: f"{sign} * {name}" for name in measure_cols}
        return aggregated_df.select(
            *exprs(cell=f"to_json(struct({', '.join(group_cols)}))"),
            *group_cols,
            *exprs(**signed_measures),
        )

    columns = view.read(at=0).columns[1:]
    measure_cols = [name for name in columns if name in ("comment_count", "points")]
    group_cols = [name for name in columns if name not in measure_cols]
    tags = (view.version(number).tag for number in range(view.number, 0, -1))
    processed_version = next(
        (
            int(tag.removeprefix(_STATE_PREFIX))
            for tag in tags
            if tag.startswith(_STATE_PREFIX)
        ),
        0,
    )

    changed_keys = (
        comment_table.keys_changed(processed_version) if processed_version else None
    )
    tag = f"{_STATE_PREFIX}{comment_table.number}"
    if changed_keys is None:
        view.replace(compute_deltas(comment_table.read(), 1), tag)
    elif processed_version < comment_table.number:
        old_df = comment_table.lookup(changed_keys, processed_version)
        new_df = comment_table.lookup(changed_keys)
        deltas = checkpoint(compute_deltas(new_df, 1).union(compute_deltas(old_df, -1)))
        grouped = deltas.unionByName(view.lookup(deltas)).groupBy("cell", *group_cols)
        view.merge(
            grouped.agg(*exprs(**{name: f"sum({name})" for name in measure_cols})), tag
        )
    return view.read().filter("comment_count > 0").drop("cell")
