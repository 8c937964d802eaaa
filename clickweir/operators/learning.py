"""Train, save and evaluate the Spark ML models used by the scoring jobs."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from clickweir.session import materialize

NEUTRAL_SCORE = 0.5


def train_scorer(
    examples: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    regularization: float = 0.05,
) -> None:
    """Fit a logistic regression of the boolean `label` on `feature_cols` and save it to `path`, which must not exist.

    Uses Newton's method, which needs fewer than ten passes over the examples where a gradient method needs
    dozens. If either class has no examples, the model returns the constant `NEUTRAL_SCORE`.
    """
    training_data = materialize(
        examples.select(*feature_cols, col("label").cast("double")), "examples"
    )
    if training_data.select("label").distinct().count() < 2:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({NEUTRAL_SCORE}) AS score FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", regParam=regularization, predictionCol="score"
            ),
        ]
    Pipeline(stages=stages).fit(training_data).save(path)


def with_score(df: DataFrame, path: str) -> DataFrame:
    """Add `score`: the positive-class probability predicted by the model saved at `path`."""
    return PipelineModel.load(path).transform(df).select(*df.columns, "score")


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Evaluate `score` against the boolean `label` and return one row with the class counts and ROC AUC.

    The AUC is null unless both classes are present.
    """
    eval_df = scored.select("score", col("label").cast("double")).persist()
    try:
        positives, negatives = eval_df.select(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        roc_auc = evaluator.evaluate(eval_df) if positives and negatives else None
    finally:
        eval_df.unpersist()
    return scored.sparkSession.range(1).select(
        lit(positives).cast("bigint").alias("positives"),
        lit(negatives).cast("bigint").alias("negatives"),
        lit(roc_auc).cast("double").alias("roc_auc"),
    )
