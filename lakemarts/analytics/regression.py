"""Linear models that are fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.session import materialized

# A small ridge penalty keeps the solution unique when levels are unseen or features are collinear.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical feature with one coefficient per ``level``, from 0 to ``levels - 1``."""

    level: Column
    levels: int

    def indicators(self) -> Column:
        """Return the row's level as a one-hot encoded array."""
        indices = F.sequence(F.lit(0), F.lit(self.levels - 1))
        return F.transform(indices, lambda index: (index == self.level).cast("double"))


def fit_linear(
    samples: DataFrame,
    target: Column,
    numeric_features: Sequence[Column],
    categorical_features: Sequence[CategoricalFeature] = (),
    weight: Column | float = 1.0,
) -> Column:
    """Fit ``target`` by least squares and return the prediction as a column expression.

    Features must be finite and non-null. Fitting takes one distributed pass over the samples,
    and the expression works on any DataFrame that has the features' input columns. If there are
    no samples, it predicts 0.
    """
    numeric_features = [feature.cast("double") for feature in numeric_features]
    features = F.concat(
        F.array(*numeric_features),
        *(feature.indicators() for feature in categorical_features)
    )
    train_df = materialized(
        samples.select(
            features.alias("x"), target.alias("label"), F.lit(weight).alias("weight")
        )
    )
    if train_df.isEmpty():
        return F.lit(0.0)
    estimator = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("x")))

    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [feature * next(coefficients) for feature in numeric_features]
    for feature in categorical_features:
        level_coefficients = [next(coefficients) for _ in range(feature.levels)]
        terms.append(F.get(F.lit(level_coefficients), feature.level))
    return sum(terms, F.lit(model.intercept))
