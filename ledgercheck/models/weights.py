"""Product weight estimation from dimensions and battery type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.operators.joins import lookup
from ledgercheck.scratch import materialize

_DIMENSION_COLUMNS = (
    "product_real_height",
    "product_real_width",
    "product_real_length",
)

# With little data, these priors make weight proportional to volume and independent of battery type.
_SLOPE_PRIOR = 2.0
_KIND_PRIOR = 1.0


def assign_train_test_split(products: DataFrame) -> DataFrame:
    """Return products with positive dimensions, marked ``train``, ``test`` or ``unknown``.

    Products without a positive weight are ``unknown``. Of the rest, barcodes ending in 0 or 5 are
    held out for evaluation.
    """
    has_weight = F.col("product_real_weight") > 0
    is_held_out = F.right("product_barcode", F.lit(1)).isin("0", "5")
    height, width, length = map(F.col, _DIMENSION_COLUMNS)
    return products.filter((height > 0) & (width > 0) & (length > 0)).withColumn(
        "role",
        F.when(has_weight & is_held_out, "test")
        .when(has_weight, "train")
        .otherwise("unknown"),
    )


def estimate_weights(products: DataFrame) -> DataFrame:
    """Add ``estimated_weight`` to the output of ``assign_train_test_split``.

    Weight is modelled as a power of the volume times a factor per battery type, using ``train``
    rows only. The exponent is fitted by log-log least squares; the factors are medians, which are
    robust to mistyped weights.
    """
    log_volume = sum(F.log(name) for name in _DIMENSION_COLUMNS)
    log_weight = F.log("product_real_weight")
    training = products.filter(F.col("role") == "train")
    slope = training.agg(
        (F.regr_sxy(log_weight, log_volume) + _SLOPE_PRIOR)
        / (F.regr_sxx(log_weight, log_volume) + _SLOPE_PRIOR)
    ).first()[0]
    volume_term = log_volume * F.lit(slope).cast("double")

    median_residual = F.percentile_approx(log_weight - volume_term, 0.5)
    overall_median = training.agg(median_residual).scalar()
    battery_stats = materialize(
        training.groupBy("contain_battery").agg(
            median_residual.alias("kind_median"), F.count("*").alias("kind_count")
        )
    )
    log_factor = _shrink_to_prior(
        F.col("kind_median"), F.col("kind_count"), F.col("overall_median")
    )
    return (
        lookup(products, battery_stats, "contain_battery", null_safe=True)
        .withColumn("overall_median", overall_median)
        .select(
            *products.columns, F.exp(volume_term + log_factor).alias("estimated_weight")
        )
    )


def _shrink_to_prior(estimate: Column, count: Column, prior: Column) -> Column:
    return F.coalesce(
        (estimate * count + prior * _KIND_PRIOR) / (count + _KIND_PRIOR), prior
    )
