"""Learned scores: booking cancellation propensity and review rating from text.

Both are Spark ML pipelines: feature extraction, indexing and model fitting
run as distributed jobs over the whole tables, and scoring is a projection.
Rows whose id ends in '0' or '5' are held out of training so quality can be
measured on rows the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, Imputer, NGram, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.text import to_int_strict
from staylytics.plans.bookings import POSITION, days_in_advance

HELD_OUT_SUFFIXES = ["0", "5"]
# Category value standing for a blank member.
BLANK_CATEGORY = "(blank)"
CANCELLED = "C"

# Hotels are left out: with few cancellations each, they teach the model chance.
BOOKING_CATEGORIES = ["fare_code", "pos", "card_group", "payment", "country_code", "room_type"]
BOOKING_NUMBERS = ["lead_days", "nights", "room_nights", "adults", "children", "amount"]


def held_out(id_col: str) -> F.Column:
    return F.substring(F.col(id_col), -1, 1).isin(HELD_OUT_SUFFIXES)


def booking_features(checked: DataFrame) -> DataFrame:
    """Per locator: the cancellation label over all valid versions and the
    features of the first valid version only."""
    valid = checked.where("is_valid")
    first = F.min_by(F.struct(*[F.col(c) for c in [*BOOKING_CATEGORIES, "check_in", "created_date", "nights",
                                                    "room_nights", "adults", "children", "net_amount"]]),
                     F.struct(*[F.col(p) for p in POSITION]))
    g = valid.groupBy("locator").agg(
        F.max(F.when(F.col("status") == CANCELLED, 1).otherwise(0)).alias("label"), first.alias("f"))
    return g.select(
        "locator", F.col("label").cast("int").alias("label"),
        *[F.coalesce(F.nullif(F.trim(F.col(f"f.{c}")), F.lit("")), F.lit(BLANK_CATEGORY)).alias(c)
          for c in BOOKING_CATEGORIES],
        days_in_advance("f.check_in", "f.created_date").cast("double").alias("lead_days"),
        *[to_int_strict(F.col(f"f.{c}")).cast("double").alias(c) for c in ["nights", "room_nights", "adults", "children"]],
        F.col("f.net_amount").try_cast("double").alias("amount"),
        held_out("locator").alias("held_out"),
    )


def cancel_propensity(feats: DataFrame) -> DataFrame:
    """Probability of cancellation per locator from its ``booking_features``,
    a logistic regression trained on locators that are not held out.

    Every stage of the fit reads the features, so pass a stored table."""
    idx = StringIndexer(inputCols=BOOKING_CATEGORIES, outputCols=[f"{c}_i" for c in BOOKING_CATEGORIES], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in BOOKING_CATEGORIES],
                        outputCols=[f"{c}_v" for c in BOOKING_CATEGORIES], handleInvalid="keep")
    imp = Imputer(inputCols=BOOKING_NUMBERS, outputCols=[f"{c}_f" for c in BOOKING_NUMBERS], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in BOOKING_CATEGORIES] + [f"{c}_f" for c in BOOKING_NUMBERS],
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            standardization=True, maxIter=100)
    model = Pipeline(stages=[idx, enc, imp, vec, lr]).fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select("locator", vector_to_array("probability")[1].alias("score"), "label", "held_out")


def review_rating_model(reviews: DataFrame) -> DataFrame:
    """Predicted rating in [0, 10] for every rated review from its title, text
    and language: hashed word and word-pair counts weighted by IDF and a
    regularized linear regression, trained on reviews that are not held out."""
    rated = reviews.where(F.col("rating").isNotNull()).select(
        "review_id", "rating", held_out("review_id").alias("held_out"),
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit("")),
                    F.concat(F.lit("lang_"), F.coalesce("language", F.lit("none")))).alias("doc"))
    tok = RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs")
    tf1 = HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 16)
    tf2 = HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 16)
    vec = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LinearRegression(featuresCol="features", labelCol="rating", regParam=0.1, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[tok, bigrams, tf1, tf2, vec, idf, lr]).fit(rated.where(~F.col("held_out")))
    out = model.transform(rated)
    predicted = F.least(F.lit(10.0), F.greatest(F.lit(0.0), F.col("prediction")))
    return out.select("review_id", predicted.alias("predicted"), "rating", "held_out")
