"""Learned scores: credit risk and offer acceptance, with Spark ML.

Training and scoring are distributed (Spark ML estimators over DataFrames);
only model coefficients or trees live on the driver.  Categorical text is
compared trimmed and lower-cased, category order is alphabetical and the
seed is fixed, so the same input always gives the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _feature_stages(categorical: Sequence[str], numeric: Sequence[str], one_hot: bool = True) -> list:
    idx = [f"{c}__idx" for c in categorical]
    stages: list = [StringIndexer(inputCols=[f"{c}__txt" for c in categorical], outputCols=idx,
                                  handleInvalid="keep", stringOrderType="alphabetAsc")]
    feats = idx
    if one_hot:
        vec = [f"{c}__vec" for c in categorical]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"))
        feats = vec
    num = [f"{c}__num" for c in numeric]
    stages.append(Imputer(inputCols=num, outputCols=[f"{c}__imp" for c in numeric], strategy="median"))
    stages.append(VectorAssembler(inputCols=feats + [f"{c}__imp" for c in numeric], outputCol="features",
                                  handleInvalid="keep"))
    return stages


def _prepare(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    return df.withColumns({
        **{f"{c}__txt": F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("(null)")) for c in categorical},
        **{f"{c}__num": F.col(c).cast("double") for c in numeric},
    })


def holdout_auc(scored: DataFrame, label: str = "label", probability: str = "probability") -> float:
    """Area under the ROC curve of ``probability`` against ``label``."""
    return BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label,
                                         metricName="areaUnderROC").evaluate(scored)


def train_and_score(df: DataFrame, train_mask, label: F.Column, categorical: Sequence[str], numeric: Sequence[str],
                    model: str = "logistic", seed: int = 42, reg: float = 0.01):
    """Fit on rows where ``train_mask`` holds, score every row.

    Returns ``(scored, fitted)``; ``scored`` has ``label``, ``probability``
    (vector) and ``score`` (probability of class 1).
    """
    prepared = _prepare(df, categorical, numeric).withColumn("label", label.cast("double"))
    if model == "logistic":
        estimator = LogisticRegression(maxIter=100, regParam=reg, elasticNetParam=0.0, featuresCol="features",
                                       labelCol="label")
        stages = _feature_stages(categorical, numeric, one_hot=True)
    else:
        estimator = GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, seed=seed, featuresCol="features",
                                  labelCol="label", maxBins=64)
        stages = _feature_stages(categorical, numeric, one_hot=False)
    fitted = Pipeline(stages=[*stages, estimator]).fit(prepared.where(train_mask & F.col("label").isNotNull()))
    return _scored(fitted, prepared), fitted


def _scored(fitted: PipelineModel, prepared: DataFrame) -> DataFrame:
    return fitted.transform(prepared).withColumn("score", vector_to_array("probability")[1])


def score_rows(fitted: PipelineModel, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Score other rows, which need no label, with a model of :func:`train_and_score`."""
    return _scored(fitted, _prepare(df, categorical, numeric))
