"""Logistic regression training and ROC AUC evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from stallbook.functions.numbers import ratio
from stallbook.operators.ordering import with_count_below
from stallbook.operators.reshape import unpivot_rows

# Divided by the row count to get the L2 penalty, so regularization weakens as the data grows.
REGULARIZATION_STRENGTH = 5.0
# Floating-point sums vary in their last bits with task order. Rounding the coefficients
# keeps the scores deterministic.
COEFFICIENT_DECIMALS = 4


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its predicted probability expression.

    Features must not be null. Returns a constant unless the training data contains both classes.
    """
    positive_count, row_count = train_df.agg(count_if(label_col), count("*")).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    numeric_features = [feature.cast("double") for feature in features]
    # With so few features, this estimator's Newton (IRLS) solver converges in a few passes.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION_STRENGTH / row_count
    ).fit(
        train_df.select(
            col(label_col).cast("double").alias("label"),
            array_to_vector(array(*numeric_features)).alias("features"),
        )
    )
    log_odds = lit(round(model.intercept, COEFFICIENT_DECIMALS))
    for coefficient, feature in zip(
        model.coefficients.toArray().tolist(), numeric_features, strict=True
    ):
        log_odds += feature * round(coefficient, COEFFICIENT_DECIMALS)
    return 1 / (1 + exp(-log_odds))


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC and the class counts for each named score.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is computed from per-score counts, which avoids a cross join.
    """
    rankings = (
        {"ranking": name, "score": score.cast("double")}
        for name, score in scores.items()
    )
    score_counts_df = (
        unpivot_rows(df, rankings, keep=[label_col])
        .groupBy("ranking", "score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        col("positives") * (col("lower_negatives") + col("negatives") / 2)
    )
    return (
        with_count_below(
            score_counts_df, "score", "negatives", "lower_negatives", by=["ranking"]
        )
        .groupBy("ranking")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            ratio(u_statistic, positives.cast("double") * negatives).alias(
                "area_under_roc"
            ),
        )
    )
