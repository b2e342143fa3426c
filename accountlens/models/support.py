"""Models of SLA breach risk and the effect of breaches on satisfaction. Both expect cleaned tickets."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, struct

from accountlens.functions.aggregates import total
from accountlens.functions.dates import start_of_day
from accountlens.functions.rules import is_true
from accountlens.functions.text import normalize_token
from accountlens.operators.reshape import computed_once, constant_table
from accountlens.plans.support import with_sla_outcome
from accountlens.workspace import materialize

_FEATURE_COLUMNS = (
    "severity",
    "ticket_type",
    "product_area",
    "assigned_team",
    "log_sla_hours",
)


def predict_sla_breaches(tickets: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Return ``breach_probability`` and the actual ``breached`` flag for tickets opened on or after the cutoff.

    A logistic regression is trained on the earlier tickets. Categorical features are hashed rather than indexed, so
    null and unseen values can be scored. Identical training examples are aggregated and weighted by their count.
    """
    labelled = with_sla_outcome(tickets, as_of).withColumn(
        "log_sla_hours", log("sla_hours")
    )
    is_before_cutoff = col("created_date") < start_of_day(cutoff)
    examples = materialize(
        labelled.filter(is_before_cutoff).groupBy(*_FEATURE_COLUMNS, "breached").count()
    )
    class_counts = dict(examples.groupBy("breached").sum("count").collect())

    scoring_df = labelled.filter(~is_before_cutoff)
    if len(class_counts) < 2:
        probability = lit(
            (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=2**13
        )
        training_df = hasher.transform(examples).withColumn(
            "label", col("breached").cast("double")
        )
        model = LogisticRegression(weightCol="count", regParam=0.002).fit(training_df)
        scoring_df = model.transform(hasher.transform(scoring_df))
        probability = vector_to_array(col("probability"))[1]
    return scoring_df.select(
        "ticket_id", "created_date", "breached", probability.alias("breach_probability")
    )


def fit_satisfaction_drivers(tickets: DataFrame, as_of: date) -> DataFrame:
    """Fit a least-squares regression of satisfaction score on resolution days, SLA breach and reopening.

    Uses resolved tickets with an SLA and a score from 1 to 5. The normal equations are aggregated and solved
    with exact arithmetic, so the result is independent of row order. All coefficients are null if and only if
    the fit has no unique solution.
    """
    rated_tickets = with_sla_outcome(
        computed_once(tickets, "satisfaction_score"), as_of
    ).filter(col("resolved_date").isNotNull() & col("satisfaction_score").between(1, 5))
    terms = {
        "intercept": lit(1),
        "resolution_days": col("resolution_days"),
        "breached": col("breached"),
        "reopened": is_true(normalize_token(col("reopened_flag")) == "y"),
    }
    grouped = rated_tickets.groupBy(
        *[term.cast("decimal(8,0)").alias(name) for name, term in terms.items()]
    ).agg(
        count("*").alias("tickets"),
        F.sum(col("satisfaction_score").cast("decimal(16,12)")).alias("scores"),
    )
    right_factors = [*(col(name) * col("tickets") for name in terms), col("scores")]
    equations = grouped.agg(
        *[
            struct(*[total(col(name) * factor) for factor in right_factors])
            for name in terms
        ]
    ).first()

    coefficients = _solve_normal_equations(
        [list(map(Fraction, equation)) for equation in equations]
    ) or [None] * len(terms)
    rows = [
        (name, coefficient, int(equations[0][0]))
        for name, coefficient in zip(terms, coefficients)
    ]
    return constant_table(
        tickets.sparkSession, rows, "term string, coefficient double, tickets bigint"
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve normal equations given as an augmented matrix. Return None on a zero pivot, as they are then singular."""
    for index in range(len(equations)):
        if not equations[index][index]:
            return None
        pivot_row = [value / equations[index][index] for value in equations[index]]
        equations = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in equations
        ]
        equations[index] = pivot_row
    return [float(row[-1]) for row in equations]
