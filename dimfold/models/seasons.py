"""Season models on player histories, trained and applied with Spark ML.

* Next class: multinomial logistic regression predicting the scoring class a
  player earns in their next played season from their history so far.
* Return: logistic regression giving the chance that an idle player plays
  next season.

Both train on every consecutive pair of snapshots, evaluate on a held-out
share of players (whole histories are held out, so no player is in both
sides), and score the last season's snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.models.features import FEATURES, history_features, with_next
from dimfold.sources import staged

HOLDOUT_SHARE = 0.2
SEED = 7


@dataclass
class Fitted:
    """The model trained on all examples, with held-out scores of a model
    trained without the held-out players: accuracy, the accuracy of a naive
    rule (keep the class / nobody returns), and for the return model the
    area under the ROC curve."""

    model: PipelineModel
    holdout_accuracy: float
    baseline_accuracy: float
    holdout_auc: float | None = None


def _held_out(examples: DataFrame) -> DataFrame:
    """``examples`` with the flag ``held_out`` for some players, by a hash of their names.

    Written once for the passes of training, which leaves the memory to Spark ML.
    """
    held = F.pmod(F.xxhash64("player_name", F.lit(SEED)), F.lit(1000)) < HOLDOUT_SHARE * 1000
    return staged(examples.withColumn("held_out", held).drop("player_name", "current_season"), "season_examples")


def _pipeline(label: str, family: str) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(family=family, maxIter=100, regParam=0.01),
    ])


def next_class_examples(snapshots: DataFrame) -> DataFrame:
    """One example per snapshot followed by a played season: features and that season's class."""
    rows = with_next(history_features(snapshots)).filter(F.col("next_since") == 0)
    return rows.drop("next_since").withColumnRenamed("next_class", "label_class")


def fit_next_class(snapshots: DataFrame) -> Fitted:
    examples = _held_out(next_class_examples(snapshots))
    train, test = examples.filter("NOT held_out"), examples.filter("held_out")
    model = _pipeline("label_class", "multinomial").fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    base = test.agg(F.avg((F.col("scoring_class") == F.col("label_class")).cast("double"))).first()[0] or 0.0
    model = _pipeline("label_class", "multinomial").fit(examples)
    return Fitted(model, float(acc), float(base))


def score_next_class(fitted: Fitted, current: DataFrame) -> DataFrame:
    """Predicted next class and class probabilities for each snapshot row."""
    labels = fitted.model.stages[0].labels
    scored = fitted.model.transform(history_features(current).withColumn("label_class", F.lit(labels[0])))
    probs = vector_to_array("probability")
    return scored.select(
        "player_name",
        "current_season",
        "scoring_class",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias(
            "predicted_next_class"
        ),
        *[probs[i].alias(f"p_{lab}") for i, lab in enumerate(labels)],
        F.lit(fitted.holdout_accuracy).alias("holdout_accuracy"),
    )


def return_examples(snapshots: DataFrame) -> DataFrame:
    """One example per idle snapshot with a following snapshot: did the player play next season?"""
    rows = with_next(history_features(snapshots))
    rows = rows.filter((F.col("years_since_last_season") > 0) & F.col("next_since").isNotNull())
    label = F.when(F.col("next_since") == 0, "returned").otherwise("stayed_out")
    return rows.withColumn("label_class", label).drop("next_class", "next_since")


def fit_return(snapshots: DataFrame) -> Fitted:
    examples = _held_out(return_examples(snapshots))
    train, test = examples.filter("NOT held_out"), examples.filter("held_out")
    model = _pipeline("label_class", "binomial").fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    base = test.agg(F.avg((F.col("label_class") == "stayed_out").cast("double"))).first()[0] or 0.0
    positive = model.stages[0].labels.index("returned")
    target = scored.withColumn("label", (F.col("label") == positive).cast("double")).withColumn(
        "score", vector_to_array("probability")[positive]
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(target)
    model = _pipeline("label_class", "binomial").fit(examples)
    return Fitted(model, float(acc), float(base), float(auc))


def score_return(fitted: Fitted, idle: DataFrame) -> DataFrame:
    """Chance of playing next season for each idle snapshot row."""
    labels = fitted.model.stages[0].labels
    scored = fitted.model.transform(history_features(idle).withColumn("label_class", F.lit(labels[0])))
    probs = vector_to_array("probability")
    return scored.select(
        "player_name",
        "current_season",
        "years_since_last_season",
        probs[labels.index("returned")].alias("p_return"),
        F.lit(fitted.holdout_auc).alias("holdout_auc"),
    )
