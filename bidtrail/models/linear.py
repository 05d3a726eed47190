"""Linear models fitted with Spark ML and applied as column expressions.

Calling a model's `transform` would serialize its training summary, and with it the session, into every task. That
fails in any session that has used an `Observation`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, expr, lit, pmod, split

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators.relational import broadcast_if_small, lookup

# Shrinkage pseudo-count: each group is treated as having this many extra rows with zero effect.
PRIOR_ROWS = 20
_BACKFITTING_PASSES = 2


@dataclass(frozen=True)
class HashedLogit:
    """Logistic regression on term frequencies. Terms are longs, hashed into a fixed number of features."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_features: int, regularization: float
    ) -> HashedLogit:
        """Fit on (`terms`, `label`) rows. If either class is missing, the model predicts the smoothed positive rate."""
        n_positive, n_negative = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not n_positive or not n_negative:
            return cls((0.0,), math.log((n_positive + 1) / (n_negative + 1)))
        hashed = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features
        ).transform(train_df)
        model = LogisticRegression(
            regParam=regularization, standardization=False, maxIter=60, tol=1e-4
        ).fit(hashed)
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def probability(self, terms: Column) -> Column:
        # Constant-folding one string into an array is much faster than using one literal per weight.
        weights = split(
            lit(",".join(f"{weight:.7g}" for weight in self.weights)), ","
        ).cast("array<double>")

        def add_weight(acc: Column, term: Column) -> Column:
            # For longs, `hash` matches the Murmur3 hash that HashingTF used in training.
            return acc + weights[pmod(F.hash(term), len(self.weights))]

        return 1 / (1 + exp(-aggregate(terms, lit(self.intercept), add_weight)))


def with_additive_fit(
    df: DataFrame, is_training: str, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fit `label` on the training rows from numeric `features` and group effects, and add the prediction as `fitted`.

    Backfitting alternates between a ridge regression and per-group mean residuals. Effects are aggregated and joined
    back, so group columns may have any cardinality and contain nulls. Smaller groups are shrunk more towards zero.
    """
    min_label, max_label = (
        df.filter(is_training).agg(F.min("label"), F.max("label")).first()
    )
    if min_label == max_label:
        return df.withColumn("fitted", lit(min_label or 0.0))
    effects = {f"{group_col}_effect": group_col for group_col in group_cols}
    components = ["trend", *effects]

    def partial_residual(component: str) -> str:
        return " - ".join(
            ["label", *(other for other in components if other != component)]
        )

    df = df.withColumns({component: lit(0.0) for component in components})
    for _ in range(_BACKFITTING_PASSES):
        df = df.withColumn(
            "trend",
            _fit_ridge(df.filter(is_training), features, partial_residual("trend")),
        )
        for effect_col, group_col in effects.items():
            shrunk_mean = {
                effect_col: f"sum({partial_residual(effect_col)}) / (count(*) + {PRIOR_ROWS})"
            }
            means = broadcast_if_small(
                df.filter(is_training)
                .groupBy(group_col)
                .agg(*aliased_columns(**shrunk_mean))
            )
            df = lookup(df.drop(effect_col), means, [group_col]).fillna(
                {effect_col: 0.0}
            )
    return df.withColumn("fitted", expr(" + ".join(components))).drop(*components)


def _fit_ridge(
    train_df: DataFrame, features: Sequence[str], target_expr: str
) -> Column:
    examples = train_df.selectExpr(*features, f"{target_expr} AS label")
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = LinearRegression(
        solver="normal", regParam=0.001, standardization=False
    ).fit(examples)
    return (
        sum(
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        + model.intercept
    )
