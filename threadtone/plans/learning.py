"""Jobs that train models on the comments or run inference with a user-supplied model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.sql import exprs
from threadtone.functions.text import clean_text
from threadtone.learning import classifier, lexicon, topics
from threadtone.learning.models import Model, OnnxModel, with_model_sentiment
from threadtone.operators.analysis import with_phrases, with_sentiment
from threadtone.project import Project
from threadtone.reports import reviews
from threadtone.runtime import checkpoint, run_concurrently
from threadtone.sources.landing import read_model_folder


def lexicon_expansion(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Suggest valences for out-of-lexicon words, such as slang, based on co-occurrence."""
    project = Project(spark, data_dir, state_dir)
    return lexicon.expand_lexicon(
        project.comments(spread=True), project.lexicon, project.stop_words
    )


def learned_sentiment(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save a model on manual labels, report its accuracy and classify every comment.

    Set ``reuse_model`` to load the latest saved model instead of training a new one.
    """
    project = Project(spark, data_dir, state_dir)
    texts = project.comments(spread=True).select("comment_id", "text")
    manual_labels = reviews.get_latest_verdicts(project.landing.table("manual_reviews"))
    scored = with_sentiment(
        classifier.with_train_test_split(texts, manual_labels), project.lexicon
    )
    model_store = project.versions("models/sentiment")
    if reuse_model:
        model = LogisticRegressionModel.load(model_store.latest())
    else:
        model = classifier.train(scored.filter("data_split = 'train'"))

    def save_model() -> None:
        if model is not None and not reuse_model:
            model_store.add(model.save)

    predictions = classifier.with_prediction(scored, model).drop("text")
    checkpointed, _ = run_concurrently(
        spark, lambda: checkpoint(predictions), save_model
    )
    project.report("learned_sentiment").publish(
        accuracy=classifier.accuracy(checkpointed)
    )
    return checkpointed.select("comment_id", "data_split", "predicted_label")


def comment_topics(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    count: int = topics.NUM_TOPICS,
) -> DataFrame:
    """Fit topics and publish term weights; return each comment's topic, terms and sentiment."""
    project = Project(spark, data_dir, state_dir)
    assignments = topics.assign_topics(
        topics.with_terms(project.all_scored(), project.stop_words), count
    )
    published = project.report("topics").publish(
        terms=topics.term_weights(assignments, count)
    )
    return topics.describe_topics(assignments, published["terms"])


def model_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    model: str | Model | None = None,
) -> DataFrame:
    """Score pending comments with a model instead of the lexicon rules and update the table.

    ``model`` is a ``Model`` or the directory of an ONNX classifier. It defaults to the landed
    ``sentiment_model``; the plan fails if no model is available.
    """
    project = Project(spark, data_dir, state_dir)
    resolved_model = _resolve_model(project, model)

    def analyse(pending: DataFrame) -> DataFrame:
        scored = with_model_sentiment(pending, resolved_model, "cleaned_text")
        return with_phrases(scored, project.stop_words, "cleaned_text")

    project.comment_table.analyse_pending(analyse)
    return project.comment_table.read().select(
        "comment_id", "video_id", "sentiment_label", "sentiment_score"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    model: str | Model | None = None,
) -> DataFrame:
    """Compare model and rule-based labels with each other and against manual labels.

    Both sets of labels are recomputed for every comment; nothing is written. See
    ``model_scoring`` for the ``model`` argument.
    """
    project = Project(spark, data_dir, state_dir)
    texts = project.comments(spread=True).select("comment_id", "category", "text")
    rule_labels = with_sentiment(texts, project.lexicon).select(
        "comment_id",
        "category",
        *exprs(rules_label="sentiment_label", text=clean_text("text")),
    )
    combined_labels = with_model_sentiment(rule_labels, _resolve_model(project, model))
    return reviews.compare_labellings(
        combined_labels.withColumnRenamed("sentiment_label", "model_label"),
        project.landing.table("manual_reviews"),
    )


def _resolve_model(project: Project, model: str | Model | None) -> Model:
    if model is None:
        return OnnxModel.of(project.landing.table("sentiment_model"))
    if isinstance(model, str):
        return OnnxModel.of(read_model_folder(project.spark, model))
    return model
