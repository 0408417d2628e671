"""Predict a listing's bedroom count from its area, toilet count, rent and text."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.cleaning import first_integer
from leasemill.functions.text import fold_accents
from leasemill.functions.values import stated_rent
from leasemill.plans.models.splits import assign_data_split, filter_train_rows
from leasemill.plans.store.listings import get_latest_postings
from leasemill.sources.workspace import materialize

MAX_BEDROOMS = 20

_MISSING_SENTINEL = -1.0


def _extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("double")


def _build_features() -> Column:
    """Build the feature array: area, toilet count, rent and any bedroom count mentioned in the text.

    Missing values are filled with a sentinel that the trees can split on.
    """
    listing_text = F.col("prose")
    area_text = F.col("room_area")
    width, depth = (
        _extract_number(area_text, r"([0-9]{1,3}) ?x ?([0-9]{1,3})", group)
        for group in (1, 2)
    )
    area = F.coalesce(
        width * depth,
        _extract_number(area_text, r"\A\s*0*([1-9][0-9]{0,5})"),
        _extract_number(listing_text, r"([0-9]{1,6}) ?m[2²]"),
    )
    bedrooms_in_text = _extract_number(
        listing_text, r"([0-9]{1,2}) ?(?:phong ngu|pn)\b"
    )
    features = [
        area,
        first_integer("toilets"),
        stated_rent("rental_price"),
        bedrooms_in_text,
    ]
    return F.array(
        *[
            F.coalesce(feature.cast("double"), F.lit(_MISSING_SENTINEL))
            for feature in features
        ]
    )


def _median_class(probabilities: Column) -> Column:
    """Return the first class whose cumulative probability reaches 0.5, which minimises the expected absolute error."""
    initial = F.struct(F.lit(0.0).alias("mass"), F.lit(0).alias("label"))

    def accumulate(acc: Column, probability: Column) -> Column:
        mass = acc.mass + probability
        return F.struct(
            mass.alias("mass"), (acc.label + (mass < 0.5).cast("int")).alias("label")
        )

    return F.aggregate(probabilities, initial, accumulate).label


def predict_bedrooms(raw_listings: DataFrame, seed: int = 0) -> DataFrame:
    """Return each posting's stated bedroom count (null if out of range) and a random forest prediction.

    The prediction defaults to 1 if there are no training rows.
    """
    fields = "bedrooms", "toilets", "room_area", "rental_price", "title", "description"
    bedroom_count = first_integer("bedrooms")
    has_valid_label = bedroom_count.between(1, MAX_BEDROOMS)
    dataset = materialize(
        get_latest_postings(raw_listings, *fields)
        .withColumn("prose", fold_accents(F.concat_ws(" ", "title", "description")))
        .select(
            "posting_id",
            assign_data_split("posting_id", has_valid_label),
            F.when(has_valid_label, bedroom_count).alias("stated_bedrooms"),
            _build_features().alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))
    passthrough_columns = ["posting_id", "data_split", "stated_bedrooms"]
    if filter_train_rows(dataset).isEmpty():
        return dataset.select(
            *passthrough_columns, F.lit(1).alias("predicted_bedrooms")
        )
    classifier = RandomForestClassifier(
        labelCol="stated_bedrooms",
        numTrees=10,
        maxDepth=9,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="all",
        seed=seed,
    )
    predictions = classifier.fit(filter_train_rows(dataset)).transform(dataset)
    return predictions.select(
        *passthrough_columns,
        _median_class(vector_to_array("probability")).alias("predicted_bedrooms"),
    )
