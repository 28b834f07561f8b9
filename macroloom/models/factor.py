"""Estimate the common inflation factor as the first principal direction of the profiles."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode

from macroloom.models.profiles import Profiles, dot
from macroloom.sinks.store import Store


def fit_common_factor(profiles: Profiles, store: Store) -> DataFrame:
    """Save the factor's monthly values and return each economy's `loading` on it.

    Spark sums the profiles' outer products into a Gram matrix. Only that matrix is collected and
    decomposed, and its size is months by months regardless of the number of economies.
    """
    product_sums = [
        expr(f"sum(entry * profile[{month}])") for month in range(profiles.months)
    ]
    entries = profiles.rows.select(
        "profile", posexplode("profile").alias("month", "entry")
    )
    totals = np.zeros(profiles.months)
    gram = np.zeros((profiles.months, profiles.months))
    for month, total, *gram_row in (
        entries.groupBy("month").agg(F.sum("entry"), *product_sums).collect()
    ):
        totals[month], gram[month] = total, gram_row

    direction = np.linalg.eigh(gram).eigenvectors[:, -1]
    factor = lit((direction if direction @ totals >= 0 else -direction).tolist())
    months = store.spark.range(profiles.months, numPartitions=1).select(
        col("id").cast("int")
    )
    store.save(
        "models/common_factor",
        months.select(
            profiles.period(col("id")).alias("period"),
            get(factor, col("id")).alias("factor"),
        ),
    )
    return profiles.rows.withColumn("loading", dot(col("profile"), factor)).drop(
        "profile"
    )
