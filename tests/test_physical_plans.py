"""Physical plan properties that determine scalability."""

import pytest

from tests.support import physical_plan
from threadtone.plans.registry import PLANS


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "sentiment_scores",
        "lexicon_sum",
        "key_phrases",
        "filtered_comments",
        "read_documents",
        "document_audit",
        "decode_messages",
    ],
)
def test_parsing_and_analysis_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    plan = physical_plan(PLANS[name](spark, awkward_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["read_documents", "document_audit", "decode_messages"]
)
def test_json_is_parsed_once(spark, awkward_dir, name):
    assert physical_plan(PLANS[name](spark, awkward_dir)).count("from_json(") == 1


def test_filtering_by_label_does_not_score_twice(spark, awkward_dir):
    assert (
        physical_plan(PLANS["filtered_comments"](spark, awkward_dir)).count("SQRT(")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(PLANS["timeline_daily"](spark, awkward_dir))
    assert "GreaterThanOrEqual(published_at" in plan
    assert "ReadSchema: struct<text:string,published_at:timestamp>" in plan


@pytest.mark.parametrize(
    "name", ["top_phrases", "evidence_comments", "trending_phrases"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, name):
    assert "Partial\n" in physical_plan(PLANS[name](spark, awkward_dir))
