"""A fitted churn classifier (Spark ML logistic regression) that scores customers, and a refit of the fixed churn model.

Features are the customer's attributes only -- never its number, name or the
label.  Categories are one-hot encoded and a missing numeric value becomes 0
plus a "missing" indicator.  The fitted pipeline is saved so later extracts
can be scored with the same model.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.segments import propensity_terms
from ledgerlight.schema import KEY_COLUMN

CATEGORICAL = ("Geography", "Gender", "NumOfProducts")
NUMERIC = ("CreditScore", "Age", "Tenure", "Balance", "HasCrCard", "IsActiveMember", "EstimatedSalary")
LABEL = "Exited"
# Customers whose features one task holds and reads again in each step of the fit.
CUSTOMERS_PER_TASK = 500_000


def model_features(df: DataFrame) -> DataFrame:
    cols = {}
    for c in NUMERIC:
        cols[f"_f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"_m_{c}"] = F.col(c).isNull().cast("double")
    for c in CATEGORICAL:
        cols[f"_c_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit("missing"))
    # age enters with a square term: churn rises faster at older ages
    cols["_f_age_sq"] = F.pow(F.coalesce(F.col("Age").cast("double"), F.lit(0.0)) / 100.0, 2)
    return df.withColumns(cols)


def churn_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"_i_{c}" for c in CATEGORICAL], outputCols=[f"_o_{c}" for c in CATEGORICAL], handleInvalid="keep"
    )
    inputs = [f"_f_{c}" for c in NUMERIC] + [f"_m_{c}" for c in NUMERIC] + ["_f_age_sq"]
    inputs += [f"_o_{c}" for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def in_even_tasks(customers: DataFrame) -> DataFrame:
    """Deal the customers out anew where a task would get more than ``CUSTOMERS_PER_TASK``.

    The features of a customer take several times the space of its row in a file, so tasks
    as large as the splits of a large table would hold too much.
    """
    sizes = customers.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    largest, total = sizes.agg(F.max("rows"), F.sum("rows")).first()
    if (largest or 0) <= CUSTOMERS_PER_TASK:
        return customers
    return customers.repartition(math.ceil(total / CUSTOMERS_PER_TASK), KEY_COLUMN)


def fit_churn_model(customers: DataFrame, model_path: str | None = None) -> PipelineModel:
    known = customers.where(F.col(LABEL).isNotNull()).select(KEY_COLUMN, LABEL, *CATEGORICAL, *NUMERIC)
    train = model_features(in_even_tasks(known)).withColumn("_label", F.col(LABEL).cast("double"))
    model = churn_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    return model


def score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    scored = model.transform(model_features(customers))
    return scored.select("CustomerId", vector_to_array("probability")[1].alias("churn_score"))


def load_churn_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# The refit measures these terms in larger units, so that all weights are of similar size.
REFIT_UNITS = {"age": 10.0, "balance": 100_000.0}


def _likelihood(rows: DataFrame, terms: list[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at the weights, its gradient and its negative second derivatives, in one pass."""
    z = reduce(Column.__add__, [F.lit(float(w)) * F.col(t) for w, t in zip(weights, terms, strict=True)])
    churned = F.col(LABEL) == 1
    scored = rows.withColumn("_z", z).withColumns({"_p": 1 / (1 + F.exp(-F.col("_z"))), "_q": 1 / (1 + F.exp(F.col("_z")))})
    scored = scored.withColumns({
        "_miss": F.when(churned, F.col("_q")).otherwise(-F.col("_p")),
        "_spread": F.col("_p") * F.col("_q"),
        "_against": F.when(churned, -F.col("_z")).otherwise(F.col("_z")),
    })
    cost = F.greatest("_against", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_against")))
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    found = scored.agg(
        -F.sum(cost),
        *[F.sum(F.col("_miss") * F.col(t)) for t in terms],
        *[F.sum(F.col("_spread") * F.col(terms[i]) * F.col(terms[j])) for i, j in pairs],
    ).first()
    value, *sums = [float("nan") if x is None else x for x in found]
    curvature = np.zeros((len(terms), len(terms)))
    for (i, j), x in zip(pairs, sums[len(terms):], strict=True):
        curvature[i, j] = curvature[j, i] = x
    return value, np.array(sums[: len(terms)]), curvature


def _inverse(curvature: np.ndarray) -> np.ndarray | None:
    """The inverse, or None if the terms do not determine all weights."""
    scale = np.sqrt(np.diag(curvature))
    if not np.all(np.isfinite(curvature)) or not np.all(scale > 0):
        return None
    even = curvature / np.outer(scale, scale)
    return np.linalg.inv(even) / np.outer(scale, scale) if np.linalg.eigvalsh(even)[0] > 1e-10 else None


def _most_likely(rows: DataFrame, terms: list[str], weights: np.ndarray, most_steps: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of the highest likelihood and their covariance, by Newton's method; None without a unique finite maximum."""
    value, gradient, curvature = _likelihood(rows, terms, weights)
    covariance = _inverse(curvature)
    for _ in range(most_steps):
        if covariance is None:
            return None
        step = covariance @ gradient
        reached = _likelihood(rows, terms, weights + step)
        while not reached[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-12:
            step = step / 2
            reached = _likelihood(rows, terms, weights + step)
        weights = weights + step
        value, gradient, curvature = reached
        covariance = _inverse(curvature)
        if covariance is not None and np.all(np.abs(step) <= 1e-8 * (1 + np.abs(weights))):
            return weights, covariance
    return None  # where a term tells all churned customers apart, its weight grows without end


def refit_churn_weights(customers: DataFrame, most_steps: int = 40) -> DataFrame:
    """The terms of the fixed churn model with their fixed weight, their refitted weight and its standard error.

    The refit maximises the likelihood over all customers with Exited 0 or 1 and a known age
    and balance.  Each step is one aggregation over them; only sums reach the driver.  Weight
    and standard error are null where no unique finite maximum exists, as without customers.
    """
    fixed = propensity_terms()
    terms = list(fixed)
    units = np.array([REFIT_UNITS.get(t, 1.0) for t in terms])
    known = customers.filter(F.col(LABEL).isin(0, 1) & F.col("Age").isNotNull() & F.col("Balance").isNotNull())
    rows = known.select(LABEL, *[(value / F.lit(float(unit))).alias(t) for (t, (_, value)), unit in zip(fixed.items(), units, strict=True)])
    found = _most_likely(rows, terms, np.array([weight for weight, _ in fixed.values()]) * units, most_steps)
    refitted = [(None, None)] * len(terms)
    if found:
        refitted = list(zip((found[0] / units).tolist(), (np.sqrt(np.diag(found[1])) / units).tolist(), strict=True))
    table = [(t, fixed[t][0], *refitted[i]) for i, t in enumerate(terms)]
    return customers.sparkSession.createDataFrame(table, "term string, fixed_weight double, weight double, std_error double")
