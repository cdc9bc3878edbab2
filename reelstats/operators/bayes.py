"""Gaussian naive Bayes on the award-count features.

Fitting is one grouped aggregate over the training rows: per class, the
row count, and per feature the mean and population variance; plus the
largest population variance of any feature over all training rows, whose
1e-9 multiple is added to every class variance.  The fitted model is a
few numbers per class and is returned to the driver like any model's
parameters; prediction is then a native column expression, so scoring
needs no join and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.features import FEATURES, LABEL

VAR_SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianNB:
    features: tuple[str, ...]
    # (label, log prior, ((mean, variance) per feature)), sorted by label.
    classes: tuple[tuple[int, float, tuple[tuple[float, float], ...]], ...]
    n_train: int = 0

    def log_joint(self, c: int) -> Column:
        """Log prior plus the Gaussian log densities of the features for class ``c``."""
        label, log_prior, params = next(x for x in self.classes if x[0] == c)
        score = F.lit(log_prior)
        for f, (mean, var) in zip(self.features, params):
            diff = F.col(f).cast("double") - F.lit(mean)
            score = score - F.lit(0.5 * math.log(2.0 * math.pi * var)) - diff * diff / F.lit(2.0 * var)
        return score

    def prediction(self) -> Column:
        """The class with the largest log joint; ties go to the smallest label.

        ``greatest`` compares structs field by field, so (score, -label)
        picks the top score and then the smallest label.
        """
        if not self.classes:
            return F.lit(None).cast("bigint")
        if len(self.classes) == 1:
            return F.lit(self.classes[0][0]).cast("bigint")
        best = F.greatest(
            *[F.struct(self.log_joint(c).alias("s"), F.lit(-c).alias("neg")) for c, _, _ in self.classes]
        )
        return (-best["neg"]).cast("bigint")


def fit_gaussian_nb(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> GaussianNB:
    """Fit class priors, means and smoothed population variances in one aggregation.

    The population variance of each feature over all training rows, which
    sets the smoothing, follows from the per-class counts, means and
    variances (total variance = mean of within-class second moments minus
    the squared overall mean), so no second pass is needed.
    """
    per_class = (
        train.groupBy(label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f).alias(f"m_{f}") for f in features],
            *[F.var_pop(f).alias(f"v_{f}") for f in features],
        )
        .collect()
    )
    total = sum(r["n"] for r in per_class)
    largest = 0.0
    for f in features:
        if total == 0:
            break
        mean = sum(r["n"] * r[f"m_{f}"] for r in per_class) / total
        second = sum(r["n"] * (r[f"v_{f}"] + r[f"m_{f}"] ** 2) for r in per_class) / total
        largest = max(largest, second - mean * mean)
    # Constant features leave no spread to smooth with; any positive one then gives all classes the same density.
    eps = VAR_SMOOTHING * (largest if largest > 0 else 1.0)
    classes = []
    for r in sorted(per_class, key=lambda r: r[label]):
        params = tuple((float(r[f"m_{f}"]), float(r[f"v_{f}"]) + eps) for f in features)
        classes.append((int(r[label]), math.log(r["n"] / total), params))
    return GaussianNB(tuple(features), tuple(classes), total)


def gaussian_nb_classify(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per test row: id, features, truth and the naive Bayes prediction."""
    model = fit_gaussian_nb(train)
    return test.select("wikidata_id", *FEATURES, F.col(LABEL).alias("truth"), model.prediction().alias("prediction"))
