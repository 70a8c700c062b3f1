"""Linear regression with mean imputation for missing features."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, zeroifnull

# Just enough to keep the normal equations solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def fit_linear(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model and return its prediction as a non-null column expression.

    Null features are imputed with their mean. The normal equations are aggregated in one
    distributed pass. The prediction is 0 if there are no training rows.
    """
    mean_aggs = (zeroifnull(avg(feature)) for feature in features)
    min_label, max_label, *means = training_df.agg(
        F.min(label), F.max(label), *mean_aggs
    ).first()
    if min_label == max_label:
        return lit(min_label or 0.0)

    centred = [
        zeroifnull(feature - mean)
        for feature, mean in zip(features, means, strict=True)
    ]
    examples = training_df.select(array_to_vector(array(*centred)), label).toDF(
        "features", "label"
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, centred, strict=True)
    )
    return sum(terms, lit(model.intercept))
