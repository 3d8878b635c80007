"""Sustained-run classifier: predict a film's opening class before release.

A film that opens with a small share of its US revenue on the first day
(class ``traccion_sostenida``) keeps selling and is worth holding in
theatres. This job learns the opening class of each film (latest figures,
one row per film) from fields known before release: main genre, budget,
release month and year. Directors are too sparse to help (most direct a
handful of films) and made the model overfit, so they are reported but
not used as a feature. It is a Spark ML pipeline: categorical
fields are hashed into a fixed-size vector (no vocabulary grows with the
data), numeric fields are assembled alongside, and a multinomial logistic
regression is trained with distributed L-BFGS.

Films are split into training and held-out sets by a hash of the film key
(about 20% held out), so the split is stable across runs and cluster
sizes. Every film is scored; ``split`` says which set it belongs to,
``held_out_accuracy`` reports accuracy over the held-out films and
``baseline_accuracy`` that of always predicting the most common training
class, the bar the model has to clear.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import release_month
from marquee.functions.labels import OPENING_CLASSES
from marquee.plans.kpis import with_opening

HELD_OUT_PERMILLE = 200


def opening_features(latest: DataFrame) -> DataFrame:
    """Pre-release fields and the opening class label of each film."""
    films = with_opening(latest)
    label = F.array_position(F.array(*[F.lit(c) for c in OPENING_CLASSES]), F.col("tipo_arranque")) - 1
    main_genre = F.lower(F.trim(F.split(F.col("genre"), r"\|").getItem(0)))
    held_out = (F.abs(F.xxhash64("title_key", "release_year")) % 1000) < HELD_OUT_PERMILLE
    return films.select(
        "title_key",
        "release_year",
        "title",
        "genre",
        "director",
        "tipo_arranque",
        label.cast("double").alias("label"),
        main_genre.alias("main_genre"),
        F.coalesce(F.col("director"), F.lit("")).alias("director_key"),
        F.coalesce(release_month("release_date"), F.lit(0)).cast("string").alias("month_key"),
        F.log1p(F.greatest(F.col("production_budget"), F.lit(0.0))).alias("log_budget"),
        (F.col("production_budget") <= 0).cast("double").alias("no_budget"),
        F.col("release_year").cast("double").alias("year"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def opening_pipeline(hash_features: int = 256) -> Pipeline:
    """Feature hashing, scaling and a multinomial logistic regression."""
    hasher = FeatureHasher(
        inputCols=["main_genre", "month_key"],
        outputCol="categorical",
        numFeatures=hash_features,
        categoricalCols=["main_genre", "month_key"],
    )
    numeric = VectorAssembler(inputCols=["log_budget", "no_budget", "year"], outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["categorical", "numeric"], outputCol="features")
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, numeric, scaler, features, model])


def sustained_run_predictions(latest: DataFrame) -> DataFrame:
    """Every film with its actual and predicted opening class."""
    data = opening_features(latest)
    data = data.checkpoint()
    model = opening_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    classes = F.array(*[F.lit(c) for c in OPENING_CLASSES])
    probs = vector_to_array("probability")
    predicted = F.element_at(classes, F.col("prediction").cast("int") + 1)
    out = scored.select(
        "title_key",
        "release_year",
        "title",
        "genre",
        "director",
        "split",
        F.col("tipo_arranque").alias("actual_class"),
        predicted.alias("predicted_class"),
        F.element_at(probs, len(OPENING_CLASSES)).alias("p_sustained"),
    )
    out = out.withColumn("keep_in_theatres", F.col("predicted_class") == F.lit(OPENING_CLASSES[-1]))
    out = out.checkpoint()
    majority = (
        out.where(F.col("split") == "train").groupBy("actual_class").count().orderBy(F.desc("count"), "actual_class").first()
    )
    test = out.where(F.col("split") == "test")
    accuracy, baseline = test.agg(
        F.avg((F.col("actual_class") == F.col("predicted_class")).cast("double")),
        F.avg((F.col("actual_class") == F.lit(majority["actual_class"] if majority else None)).cast("double")),
    ).collect()[0]
    return out.withColumns(
        {"held_out_accuracy": F.lit(accuracy).cast("double"), "baseline_accuracy": F.lit(baseline).cast("double")}
    )
