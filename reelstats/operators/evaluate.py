"""Side-by-side predictions, accuracy scores and model comparison.

All three classifiers predict per distinct feature position (naive Bayes
as a column expression), so the per-row prediction table is the test
rows joined once to a small table of positions and predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import bayes, neighbours, svm
from reelstats.operators.features import FEATURES, LABEL
from reelstats.operators.stats import grid

MODEL_COLUMNS = (("knn", "knn_prediction"), ("naive_bayes", "nb_prediction"), ("svm", "svm_prediction"))


def majority_label(train: DataFrame, label: str = LABEL):
    """The most frequent training label, the smallest on a tie; None without training rows."""
    row = (
        train.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by(label, F.struct(-F.col("n"), F.col(label))).alias("m"))
        .first()
    )
    return None if row is None else row["m"]


def prediction_table(train: DataFrame, test: DataFrame, k: int = 40, nb: bayes.GaussianNB | None = None) -> DataFrame:
    """Per test row: id, features, truth and the kNN, naive Bayes and kernel SVM predictions."""
    knn = neighbours.knn_positions(train, test, k).withColumnRenamed("prediction", "knn_prediction")
    kern = svm.kernel_svm_positions(train, test).withColumnRenamed("prediction", "svm_prediction")
    nb = nb or bayes.fit_gaussian_nb(train)
    positions = knn.join(kern, list(FEATURES), "full")
    return neighbours.predict_rows(test, positions.withColumnRenamed("knn_prediction", "prediction")).select(
        "wikidata_id",
        *FEATURES,
        F.col(LABEL).alias("truth"),
        F.col("prediction").cast("bigint").alias("knn_prediction"),
        nb.prediction().alias("nb_prediction"),
        F.col("svm_prediction").cast("bigint"),
    )


def compare_models(train: DataFrame, test: DataFrame, k: int = 40) -> DataFrame:
    """Training and test sizes and exact-match accuracy of the three classifiers."""
    nb = bayes.fit_gaussian_nb(train)
    n_train = nb.n_train
    table = prediction_table(train, test, k, nb)
    sums = table.agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.count_if(F.col(c) == F.col("truth")).alias(f"ok_{m}") for m, c in MODEL_COLUMNS],
    )
    stack = F.stack(
        F.lit(len(MODEL_COLUMNS)), *[x for m, _ in MODEL_COLUMNS for x in (F.lit(m), F.col(f"ok_{m}"))]
    ).alias("model", "n_correct")
    return sums.select("n_test", stack).select(
        "model",
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )


def model_accuracy(train: DataFrame, test: DataFrame, k: int = 40) -> DataFrame:
    """Exact-match accuracy of kNN, naive Bayes and the always-majority baseline."""
    majority = majority_label(train)
    knn = neighbours.knn_positions(train, test, k).withColumnRenamed("prediction", "knn")
    nb = bayes.fit_gaussian_nb(train)
    scored = neighbours.predict_rows(test, knn.withColumnRenamed("knn", "prediction")).select(
        F.col(LABEL).alias("truth"),
        F.col("prediction").alias("p_knn"),
        nb.prediction().alias("p_naive_bayes"),
        F.lit(majority).cast("bigint").alias("p_majority"),
    )
    models = ("knn", "naive_bayes", "majority")
    sums = scored.agg(
        F.count(F.lit(1)).alias("n_test"), *[F.count_if(F.col(f"p_{m}") == F.col("truth")).alias(f"ok_{m}") for m in models]
    )
    stack = F.stack(F.lit(len(models)), *[x for m in models for x in (F.lit(m), F.col(f"ok_{m}"))]).alias(
        "model", "n_correct"
    )
    return sums.select("n_test", stack).select(
        "model",
        F.col("n_test").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


def misclassified_rows(knn_rows: DataFrame) -> DataFrame:
    """Rows whose prediction differs from the truth (a missing prediction counts as different)."""
    return knn_rows.filter(~F.col("prediction").eqNullSafe(F.col("truth")))


def predictions_from(train: DataFrame, test: DataFrame, features: Sequence[str], cell: float = 1.0, k: int = 40) -> DataFrame:
    """Test rows with truth and one column per model: knn, naive_bayes, svm and majority, on any feature columns.

    ``cell`` is the side of the smallest cells in which neighbours are sought; it should suit the features' steps.
    """
    features = list(features)
    nb = bayes.fit_gaussian_nb(train, features)
    knn = neighbours.knn_positions(train, test, k, features, base=cell).withColumnRenamed("prediction", "knn")
    kern = svm.kernel_svm_positions(train, test, features=features, most_vectors=svm.SAMPLED).withColumnRenamed("prediction", "svm")
    scored = test.join(knn, features, "left").join(kern, features, "left")
    majority = F.lit(majority_label(train)).cast("bigint").alias("majority")
    return scored.select("wikidata_id", *features, F.col(LABEL).alias("truth"), F.col("knn").cast("bigint"), nb.prediction().alias("naive_bayes"), "svm", majority)


def winner_scores(predicted: DataFrame, n_train: int, models: Sequence[str] = ("knn", "naive_bayes", "svm", "majority")) -> DataFrame:
    """How often each model is right, and how many of the winners it finds."""
    long = predicted.select("truth", F.stack(F.lit(len(models)), *[v for m in models for v in (F.lit(m), F.col(m))]).alias("model", "prediction"))
    won = F.col("truth") > 0
    sums = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("truth") == F.col("prediction")).alias("n_correct"),
        F.count_if(won).alias("n_winners"),
        F.count_if(won & (F.col("prediction") > 0)).alias("n_winners_found"),
    )
    full = grid(predicted, [("model", list(models))]).join(sums, "model", "left").fillna(0)
    return full.select(
        "model", F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"), "n_winners", "n_winners_found",
    )
