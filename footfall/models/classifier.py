"""Binary logistic regression helpers shared by the payment and abuse models."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

DEFAULT_SCORE = 0.5


def _has_both_labels(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])


def fit_classifier(
    train_df: DataFrame, label_col: str, featurizer: Transformer
) -> PipelineModel:
    """Fit a logistic regression for `label_col` on the `features` column added by `featurizer`.

    Training requires both classes. If either is missing, return a featurizer-only pipeline.
    """
    if not _has_both_labels(train_df, label_col):
        return PipelineModel([featurizer])
    regression = LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4)
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    return Pipeline(stages=[featurizer, regression]).fit(labelled_df)


def with_score(model: PipelineModel, df: DataFrame, score_col: str) -> DataFrame:
    """Add `score_col` with the predicted probability of the positive class."""
    scored_df = model.transform(df)
    is_trained = "probability" in scored_df.columns
    score = vector_to_array("probability")[1] if is_trained else lit(DEFAULT_SCORE)
    return scored_df.select(*df.columns, score.alias(score_col))


def area_under_roc(
    scored_df: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Return the ROC AUC of `score_col`, or `None` if either class is missing."""
    if not _has_both_labels(scored_df, label_col):
        return None
    eval_df = scored_df.select(col(label_col).cast("double").alias("label"), score_col)
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(eval_df)
