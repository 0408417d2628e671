"""Estimate fair rents and cluster houses into segments by size and rent."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.plans.market.posts import (
    HAS_POST_ID,
    deduplicate_houses,
    deduplicate_posts,
    housed_posts,
)
from leasemill.plans.models.splits import assign_data_split, filter_train_rows
from leasemill.sources.workspace import materialize

# Rents outside this range (VND per month) come from a misparsed unit or a placeholder.
LOWEST_RENT, HIGHEST_RENT = 1_000_000, 200_000_000

_IS_PLAUSIBLE_RENT = f"rental_price BETWEEN {LOWEST_RENT} AND {HIGHEST_RENT}"
_MIN_AREA = 10

# Each value of a feature cross, including null, gets a weight. Coarse crosses are a fallback for finer ones.
_FEATURE_CROSSES = [
    ["city"],
    ["city", "district"],
    ["city", "district", "ward"],
    ["size_class"],
    ["size_band"],
    ["num_bedrooms"],
    ["num_toilets"],
    ["size_class", "num_bedrooms"],
]


def _with_features(
    posts: DataFrame, houses: DataFrame, post_amenity: DataFrame
) -> DataFrame:
    """Return each post with its ``traits``: one string per entry of ``_FEATURE_CROSSES``, plus its amenity ids."""
    house_columns = [
        "city",
        "district",
        "ward",
        "room_area",
        "num_bedrooms",
        "num_toilets",
    ]
    amenities = post_amenity.groupBy("post_id").agg(
        F.collect_set("amenity_id").alias("amenities")
    )
    joined = (
        housed_posts(posts, houses, ["rental_price"], house_columns)
        .filter(HAS_POST_ID)
        .join(amenities, "post_id", "left")
    )
    log_area = F.when(joined.room_area >= _MIN_AREA, F.log("room_area"))
    binned = joined.withColumns(
        {"size_class": F.floor(log_area * 2), "size_band": F.floor(log_area * 8)}
    )
    crossed_features = F.array(
        *[
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
            for columns in _FEATURE_CROSSES
        ]
    )
    return binned.select(
        "post_id",
        assign_data_split("post_id", F.expr(_IS_PLAUSIBLE_RENT)),
        "rental_price",
        F.concat(crossed_features, F.coalesce("amenities", F.array())).alias("traits"),
    )


def estimate_rents(
    posts: DataFrame,
    houses: DataFrame,
    post_amenity: DataFrame,
    n_features: int = 2**15,
) -> DataFrame:
    """Return each post's rent and its ``predicted_rent`` from a ridge regression on log rent.

    The log target makes feature effects multiplicative. Feature hashing keeps the model size fixed, and a house
    in an unseen ward falls back to its district. Without training data, the prediction is ``LOWEST_RENT``.
    """
    dataset = materialize(_with_features(posts, houses, post_amenity))
    base_columns = ["post_id", "data_split", "rental_price"]
    n_train, min_rent, max_rent = (
        filter_train_rows(dataset)
        .agg(F.count("*"), F.min("rental_price"), F.max("rental_price"))
        .first()
    )
    if min_rent == max_rent:
        return dataset.select(
            *base_columns, F.lit(float(min_rent or LOWEST_RENT)).alias("predicted_rent")
        )
    featurized = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=n_features
    ).transform(dataset)
    regression = LinearRegression(
        regParam=1 / n_train,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(
        filter_train_rows(featurized).withColumn("label", F.log("rental_price"))
    )
    clipped_rent = F.least(
        F.greatest(F.exp("prediction"), F.lit(LOWEST_RENT)), F.lit(HIGHEST_RENT)
    )
    return model.transform(featurized).select(
        *base_columns, clipped_rent.alias("predicted_rent")
    )


def segment_houses(
    posts: DataFrame, houses: DataFrame, n_segments: int = 6, n_init: int = 2
) -> DataFrame:
    """Return each priced house's ``mean_rent`` and its k-means ``segment`` by area, room counts and rent.

    The lowest-cost model of ``n_init`` initializations is used. Segments are numbered by ascending rent.
    """
    priced_posts = deduplicate_posts(posts, "house_id", "rental_price").filter(
        _IS_PLAUSIBLE_RENT
    )
    rents = priced_posts.groupBy("house_id").agg(
        F.avg("rental_price").alias("mean_rent")
    )
    valid_houses = (
        deduplicate_houses(houses, "room_area", "num_bedrooms", "num_toilets")
        .dropna()
        .filter("room_area > 0")
    )
    dataset = materialize(valid_houses.join(rents, "house_id"))

    features = [
        F.log("room_area"),
        F.col("num_bedrooms"),
        F.col("num_toilets"),
        F.log("mean_rent"),
    ]
    means, stddevs = dataset.agg(
        *[F.array(*map(agg_fn, features)) for agg_fn in (F.avg, F.stddev_pop)]
    ).first()
    if not any(stddevs):
        return dataset.select("house_id", "mean_rent", F.lit(0).alias("segment"))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    featurized = dataset.withColumn("features", array_to_vector(F.array(*scaled)))

    models = [
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=5e-3).fit(featurized)
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_rents = [center[-1] for center in best_model.clusterCenters()]
    clusters_by_rent = sorted(
        range(len(centroid_rents)), key=centroid_rents.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_rent), F.col("prediction")).cast("int") - 1
    )
    return best_model.transform(featurized).select(
        "house_id", "mean_rent", segment.alias("segment")
    )
