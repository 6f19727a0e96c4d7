"""A sentiment classifier trained on manually labelled comments.

Uses multinomial logistic regression on hashed words and the rule-based label and score. It starts
out about as accurate as the rules, and learns slang and sarcasm as more labels are added.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from threadtone.functions.scores import LABELS
from threadtone.functions.sql import exprs, literals, percent
from threadtone.functions.text import words
from threadtone.runtime import checkpoint

# Size of the hashed feature space, independent of the number of comments.
FEATURES = 1 << 16
# Training stops when the relative change in loss is below TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200
# Divided by the number of training examples, so regularisation weakens as the training set grows.
_REGULARISATION = 3.0
# Term frequency of the rule-based label feature, which lets it avoid most of the L2 penalty.
_RULE_WEIGHT = 2

_LABELS = f"array({literals(LABELS)})"


def with_train_test_split(comments_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``data_split``, holding out 25% of labelled comments by ID hash."""
    split_expr = """CASE WHEN verdict IS NULL THEN 'unlabelled'
                    WHEN sha2(comment_id, 256) < '4' THEN 'test' ELSE 'train' END"""
    return comments_df.join(labels_df, "comment_id", "left").selectExpr(
        "*", f"{split_expr} AS data_split"
    )


def train(
    labelled_df: DataFrame,
    num_features: int = FEATURES,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticRegressionModel | None:
    """Fit a model on scored comments with a ``verdict``; return None if the input is empty."""
    train_df = checkpoint(
        labelled_df.selectExpr(
            "text",
            "sentiment_label",
            "sentiment_score",
            f"double(array_position({_LABELS}, verdict) - 1) AS label",
        )
    )
    num_examples = train_df.count()
    if num_examples == 0:
        return None
    estimator = LogisticRegression(
        family="multinomial",
        tol=tolerance,
        maxIter=max_iterations,
        regParam=_REGULARISATION / num_examples,
        standardization=False,
    )
    return estimator.fit(_with_features(train_df, num_features))


def with_prediction(
    scored_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``predicted_label``, defaulting to 'neutral' if ``model`` is None."""
    if model is None:
        return scored_df.withColumn("predicted_label", lit("neutral"))
    predictions_df = model.transform(_with_features(scored_df, model.numFeatures))
    return predictions_df.selectExpr(
        *scored_df.columns, f"{_LABELS}[int(prediction)] AS predicted_label"
    )


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute model and rule-based accuracy against the manual labels for each labelled split."""
    return (
        predictions_df.filter("verdict IS NOT NULL")
        .groupBy("data_split")
        .agg(
            *exprs(
                comment_count="count(*)",
                model_pct=percent("count_if(predicted_label = verdict)", "count(*)"),
                rules_pct=percent("count_if(sentiment_label = verdict)", "count(*)"),
            )
        )
    )


def _with_features(scored_df: DataFrame, num_features: int) -> DataFrame:
    # Words never contain '=', so the rule-based terms cannot be mistaken for words.
    terms = f"""concat(array_distinct({words("text")}),
                       array_repeat('label=' || sentiment_label, {_RULE_WEIGHT}),
                       array('strength=' || int(sentiment_score * 4)))"""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    return hashing_tf.transform(scored_df.withColumn("terms", expr(terms)))
