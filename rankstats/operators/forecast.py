"""Next-month X rating forecast per active player and rule.

Features come from each player's own history in the rule, built with windows partitioned by (player, rule), plus
the month's mean rating of the weapon family the player used. A linear model is fitted with Spark ML on every
month-to-next-month transition before the last one, evaluated on the last transition (held out), refitted on all
transitions, and applied to the players of the latest month. Everything stays in Spark: training aggregates are
distributed and no player history is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.time import add_months
from rankstats.operators.usage import with_original

FEATURES = ["rating_d", "rank_d", "delta_prev", "months_seen", "best_so_far", "family_mean", "gap_months"]


def history_features(x: DataFrame, weapons: DataFrame) -> DataFrame:
    """One row per X row with features from the player's history in that rule up to and including that month."""
    fam = with_original(x, weapons, "left").withColumn("family", F.coalesce("original_id", "weapon_id"))
    fam_mean = fam.groupBy("start_time", "rule_id", "family").agg(
        (F.sum("rating").cast("double") / F.count("*")).alias("family_mean")
    )
    w = Window.partitionBy("player_id", "rule_id").orderBy("start_time")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (
        fam.join(fam_mean, ["start_time", "rule_id", "family"], "left")
        .withColumn("rating_d", F.col("rating").cast("double"))
        .withColumn("rank_d", F.col("rank").cast("double"))
        .withColumn("prev_rating", F.lag("rating_d").over(w))
        .withColumn("prev_time", F.lag("start_time").over(w))
        .withColumn("next_rating", F.lead("rating_d").over(w))
        .withColumn("next_time", F.lead("start_time").over(w))
        .withColumn("delta_prev", F.coalesce(F.col("rating_d") - F.col("prev_rating"), F.lit(0.0)))
        .withColumn("months_seen", F.count("*").over(upto).cast("double"))
        .withColumn("best_so_far", F.max("rating_d").over(upto))
        .withColumn(
            "gap_months",
            F.coalesce(F.months_between("start_time", "prev_time").cast("double"), F.lit(0.0)),
        )
    )
    return h.fillna({"family_mean": 0.0, "rank_d": 0.0})


@dataclass
class Forecast:
    predictions: DataFrame
    holdout_rmse: float | None
    naive_rmse: float | None
    holdout: DataFrame | None = None

    def accuracy_by_rule(self) -> DataFrame | None:
        """Held-out RMSE per rule for the model and for carrying the last rating forward, with the row count."""
        if self.holdout is None:
            return None
        err = F.col("prediction") - F.col("label")
        naive = F.col("rating_d") - F.col("label")
        return self.holdout.groupBy("rule_id").agg(
            F.count("*").alias("rows"),
            F.sqrt(F.avg(err * err)).alias("model_rmse"),
            F.sqrt(F.avg(naive * naive)).alias("carry_forward_rmse"),
        )


def x_rating_forecast(x: DataFrame, weapons: DataFrame) -> Forecast:
    """Predicted rating for the month after the latest one, per player with a row in the latest month and rule."""
    # The features feed several fits and evaluations; a reliable checkpoint computes them once and cuts lineage.
    h = history_features(x, weapons).checkpoint()
    labelled = h.filter(F.col("next_time") == add_months("start_time", 1)).withColumn("label", F.col("next_rating"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    last = h.agg(F.max("start_time").alias("m"))
    holdout_month = last.select(add_months("m", -1).alias("hm"))
    train = labelled.join(holdout_month, F.col("start_time") < F.col("hm")).drop("hm")
    test = labelled.join(holdout_month, F.col("start_time") == F.col("hm")).drop("hm")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0)
    holdout_rmse = naive_rmse = None
    holdout = None
    if train.limit(1).count() and test.limit(1).count():
        model = lr.fit(assembler.transform(train))
        scored = model.transform(assembler.transform(test))
        ev = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
        holdout_rmse = ev.evaluate(scored)
        naive_rmse = ev.evaluate(scored.withColumn("prediction", F.col("rating_d")))
        holdout = scored.select("rule_id", "label", "prediction", "rating_d")
    active = h.join(last, F.col("start_time") == F.col("m")).drop("m")
    if labelled.limit(1).count():
        model = lr.fit(assembler.transform(labelled))
        scored = model.transform(assembler.transform(active))
    else:
        scored = active.withColumn("prediction", F.col("rating_d"))
    predictions = scored.select(
        "player_id",
        "rule_id",
        add_months("start_time", 1).alias("start_time"),
        F.col("rating").alias("last_rating"),
        F.round("prediction", 1).try_cast("decimal(5,1)").alias("predicted_rating"),
    )
    return Forecast(predictions, holdout_rmse, naive_rmse, holdout)
