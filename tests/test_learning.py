import hashlib
import math
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.builders import write_landing_tables, stored
from tests.support import collect_by_key, run_duckdb_query, physical_plan, rows
from threadtone.learning import lexicon, topics
from threadtone.learning.classifier import FEATURES
from threadtone.plans.learning import comment_topics, learned_sentiment
from threadtone.plans.statements import statement
from threadtone.project import Project

ROTATED_LABELS = {"positive": "neutral", "neutral": "negative", "negative": "positive"}


def is_held_out(comment_id: str) -> bool:
    return hashlib.sha256(comment_id.encode()).hexdigest()[0] in "0123"


def make_reviews(labels: dict[str, str]) -> list[dict]:
    return [{"comment_id": key, "manual_label": label} for key, label in labels.items()]


@pytest.fixture(scope="module")
def verdicts(samples) -> dict[str, str]:
    query = f"SELECT comment_id, verdict FROM ({statement('judged_comments')})"
    return dict(run_duckdb_query(query, samples / "sf0.01")[1])


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory) -> tuple[Project, dict]:
    project = Project(spark, samples / "sf0.01", tmp_path_factory.mktemp("state"))
    predictions = learned_sentiment(spark, samples / "sf0.01", project.state_dir)
    return project, collect_by_key(predictions, "comment_id")


def train_and_predict(spark, samples, folder, labels: dict[str, str]) -> dict:
    tables = {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in ("stored_comments", "sentiment_lexicon")
    }
    data_dir = write_landing_tables(
        folder, manual_reviews=make_reviews(labels), **tables
    )
    return collect_by_key(learned_sentiment(spark, data_dir), "comment_id")


def accuracy_gain_over_baseline(predictions: dict, labels: dict[str, str]) -> float:
    held_out = {key: label for key, label in labels.items() if is_held_out(key)}
    num_correct = sum(
        predictions[key]["predicted_label"] == held_out[key] for key in held_out
    )
    return (num_correct - max(Counter(held_out.values()).values())) / len(held_out)


def test_classifier_beats_majority_baseline_on_held_out_comments(trained, verdicts):
    _, predictions = trained
    assert accuracy_gain_over_baseline(predictions, verdicts) >= 0.15
    for key, row in predictions.items():
        expected = "test" if is_held_out(key) else "train"
        assert row["data_split"] == (expected if key in verdicts else "unlabelled")


def test_classifier_learns_from_manual_labels_not_rules(
    spark, samples, tmp_path, verdicts
):
    rotated = {key: ROTATED_LABELS[label] for key, label in verdicts.items()}
    assert (
        accuracy_gain_over_baseline(
            train_and_predict(spark, samples, tmp_path, rotated), rotated
        )
        >= 0.15
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, samples, tmp_path, trained, verdicts
):
    modified_labels = {
        key: ROTATED_LABELS[v] if is_held_out(key) else v for key, v in verdicts.items()
    }
    assert train_and_predict(spark, samples, tmp_path, modified_labels) == trained[1]


def test_saved_model_reproduces_predictions_and_reports_accuracy(
    spark, samples, trained
):
    project, predictions = trained
    reloaded_predictions = learned_sentiment(
        spark, samples / "sf0.01", project.state_dir, reuse_model=True
    )
    assert collect_by_key(reloaded_predictions, "comment_id") == predictions
    assert project.versions("models/sentiment").number == 1
    report = collect_by_key(
        project.report("learned_sentiment").read("accuracy"), "data_split"
    )["test"]
    assert report["model_pct"] >= report["rules_pct"] - 2


@pytest.mark.parametrize("verdict", [None, "positive", "negative"])
def test_training_handles_no_labels_or_single_class(spark, tmp_path, verdict):
    comments = [
        stored(f"c{n}", text)
        for n, text in enumerate([None, "", "good", "bad", "😀"] * 2)
    ]
    reviews = make_reviews({comment["comment_id"]: verdict for comment in comments})
    data_dir = write_landing_tables(
        tmp_path, stored_comments=comments, manual_reviews=reviews
    )
    predictions = rows(
        learned_sentiment(spark, data_dir, tmp_path / "state"), "predicted_label"
    )
    assert predictions == [(verdict or "neutral",)] * len(comments)
    if verdict:
        assert (
            saved_feature_count(Project(spark, data_dir, tmp_path / "state"))
            == FEATURES
        )


def saved_feature_count(project: Project) -> int:
    return LogisticRegressionModel.load(
        project.versions("models/sentiment").latest()
    ).numFeatures


def test_feature_count_is_independent_of_training_set_size(trained):
    assert saved_feature_count(trained[0]) == FEATURES


def terms_by_comment(data_dir) -> dict[str, list[str]]:
    query = f"""
        SELECT comment_id, word FROM ({statement("comment_words")})
        ANTI JOIN stop_words USING (word)
        QUALIFY count(DISTINCT comment_id) OVER (PARTITION BY word) >= 5"""
    terms = defaultdict(list)
    for comment_id, word in run_duckdb_query(query, data_dir)[1]:
        terms[comment_id].append(word)
    return terms


def mutual_information(bags: list[list[str]], topic_ids: list[int]) -> float:
    pairs = [(term, topic) for bag, topic in zip(bags, topic_ids) for term in bag]
    term_counts, topic_counts = (Counter(values) for values in zip(*pairs))
    return sum(
        n * math.log(n * len(pairs) / (term_counts[term] * topic_counts[topic]))
        for (term, topic), n in Counter(pairs).items()
    ) / len(pairs)


def test_topics_are_informative_and_no_topic_dominates(spark, samples):
    terms = terms_by_comment(samples / "sf0.01")
    assignments = collect_by_key(
        comment_topics(spark, samples / "sf0.01"), "comment_id"
    )
    bags = list(terms.values())
    topic_ids = [assignments[key]["topic_no"] for key in terms]
    shuffled = Random(1).sample(topic_ids, len(topic_ids))
    assert (
        mutual_information(bags, topic_ids) - mutual_information(bags, shuffled) >= 0.35
    )
    assert (
        set(topic_ids) == set(range(8))
        and max(Counter(topic_ids).values()) <= len(topic_ids) / 2
    )


def test_heavily_duplicated_text_does_not_create_dominant_topic(
    spark, samples, tmp_path
):
    comments = pq.read_table(samples / "sf0.01" / "stored_comments.parquet").to_pylist()
    comments += [
        stored(f"copy{n}", "great camera and battery")
        for n in range(len(comments) // 2)
    ]
    stop_words = pq.read_table(samples / "sf0.01" / "stop_words.parquet").to_pylist()
    data_dir = write_landing_tables(
        tmp_path, stored_comments=comments, stop_words=stop_words
    )
    topic_sizes = Counter(rows(comment_topics(spark, data_dir), "topic_no"))
    assert max(topic_sizes.values()) <= topic_sizes.total() / 2


def test_expected_counts_include_every_term_of_long_comment(spark):
    comments = spark.sql(
        "VALUES (array_repeat(1, 2000)), (array(2)) AS comments(slots)"
    )
    model = spark.sparkContext.broadcast((np.array([1, 2], np.int32), np.zeros((2, 4))))
    assert rows(topics.compute_expected_counts(comments, model, 4)) == [
        (1, [500] * 4),
        (2, [0.25] * 4),
    ]


def test_lexicon_iterations_do_not_shuffle_by_comment_id(
    spark, awkward_dir, monkeypatch
):
    plans, next_values = [], lexicon.next_values

    def capture_plan(occurrences, values):
        result = next_values(occurrences, values)
        plans.append(physical_plan(result).partition("InMemoryTableScan")[0])
        return result

    monkeypatch.setattr(lexicon, "next_values", capture_plan)
    project = Project(spark, awkward_dir)
    lexicon.expand_lexicon(
        project.comments(), project.lexicon, project.stop_words, passes=2
    )
    assert len(plans) == 2 and not any(
        "hashpartitioning(comment_id" in plan for plan in plans
    )


def test_topics_cover_exactly_the_comments_with_terms(spark, awkward_dir, tmp_path):
    terms = terms_by_comment(awkward_dir)
    project = Project(spark, awkward_dir, tmp_path)
    vocabulary = {term for bag in terms.values() for term in bag}
    scores = dict(rows(project.scored(), "comment_id", "sentiment_score"))
    assignments = collect_by_key(
        comment_topics(spark, awkward_dir, tmp_path), "comment_id"
    )

    assert assignments.keys() == terms.keys()
    for row in assignments.values():
        members = [
            key
            for key in assignments
            if assignments[key]["topic_no"] == row["topic_no"]
        ]
        assert row["topic_score"] == pytest.approx(mean(scores[key] for key in members))
        assert len(set(row["top_terms"]) & vocabulary) == len(row["top_terms"]) == 10
    assert project.report("topics").read("terms").count() == 8 * len(vocabulary)
