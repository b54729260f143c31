"""Predict whether a ticket will be paid, using logistic regression on features known at issue time."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    when,
    year,
)

from curbstar.functions.measures import or_zero
from curbstar.functions.times import start_of_day
from curbstar.operators.ranking import top_row_by
from curbstar.reports.payments import bills, sum_payments_by_summons
from curbstar.schemas import SUMMONS
from curbstar.storage.scratch import materialize

_TICKET_FEATURES = ["registration_state", "plate_type", "issuing_agency"]
# All features are categorical. Feature hashing needs no vocabulary and handles unseen values.
_FEATURES = [*_TICKET_FEATURES, "age_band", "fine_band"]
_NUM_HASH_FEATURES = 1 << 13
_PLAUSIBLE_AGES = (-1, 80)
_YEARS_PER_BAND = 4
# L2 regularization strength in bills: a category needs about this many to outweigh the prior.
_PRIOR_BILLS = 4.0


def label_bills(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each bill with its features and ``paid`` label. ``facts`` must include the raw ticket columns."""
    ticket_attributes = top_row_by(
        [], ["fine_amount", "vehicle_year", *_TICKET_FEATURES]
    ).alias("traits")
    bills_df = (
        bills(facts, ticket_attributes)
        .join(sum_payments_by_summons(payments), SUMMONS, "left")
        .select("*", "traits.*")
    )
    vehicle_age = year("issued") - col("vehicle_year").cast("bigint")
    bands = {
        "age_band": when(
            vehicle_age.between(*_PLAUSIBLE_AGES),
            floor(F.abs(vehicle_age) / _YEARS_PER_BAND),
        ),
        "fine_band": floor(2 * log2(col("fine_amount") + 1)),
    }
    features = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _FEATURES
    ]
    return bills_df.withColumns(bands).select(
        SUMMONS, "issued", (or_zero("paid") > 0).alias("paid"), *features
    )


def score_new_bills(
    facts: DataFrame, payments: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on bills issued before the cutoff and predict a payment ``probability`` for those on or after it."""
    labelled = materialize(label_bills(facts, payments))
    is_before_cutoff = col("issued") < start_of_day(cutoff)
    # Aggregate bills with the same features and label into one weighted row, so iterations never rescan the bills.
    # Sort for reproducibility: row order affects floating-point rounding in the fit.
    train_df = materialize(
        labelled.filter(is_before_cutoff)
        .groupBy(*_FEATURES, col("paid").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
        .sortWithinPartitions(*_FEATURES, "label")
    )
    bill_count, paid_count = train_df.agg(
        or_zero(F.sum("weight")), or_zero(F.sum(expr("weight * label")))
    ).first()
    new_bills = labelled.filter(~is_before_cutoff)
    if paid_count in (0, bill_count):
        # The training data has fewer than two classes, so fall back to the Laplace-smoothed base rate.
        return new_bills.select(
            SUMMONS,
            "paid",
            lit((paid_count + 1) / (bill_count + 2)).alias("probability"),
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_BILLS / bill_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    predictions = (
        Pipeline(stages=[hasher, regression]).fit(train_df).transform(new_bills)
    )
    return predictions.select(
        SUMMONS, "paid", vector_to_array("probability")[1].alias("probability")
    )
