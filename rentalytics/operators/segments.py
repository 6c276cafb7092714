"""Customer segmentation and prediction models on per-user and per-rental features.

Features come from the user metrics table. Standardisation uses one global
aggregate (means and population deviations), joined back as a one-row
table, so it is a single distributed pass. Models are MLlib estimators,
which fit by distributed passes over the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.expressions import exact_hours
from rentalytics.operators.lineage import cut

FEATURES = ["total_rentals", "total_spent", "avg_rental_amount", "avg_rental_duration_hours"]
Z_FEATURES = [f"{c}_z" for c in FEATURES]
SEGMENTS = 4
SEED = 42

# Vehicle types the type model predicts, exactly as spelt in the data.
VEHICLE_TYPES = ["basic", "premium", "high_end"]


def _complete(user_metrics: DataFrame) -> DataFrame:
    complete = F.col(FEATURES[0]).isNotNull()
    for c in FEATURES[1:]:
        complete = complete & F.col(c).isNotNull()
    return user_metrics.where(complete)


def with_scaled_features(user_metrics: DataFrame) -> DataFrame:
    """User metric rows with all four features, plus their z-scores (0 where a feature is constant)."""
    rows = _complete(user_metrics)
    stats = rows.agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURES]).withColumn("_k", F.lit(1))
    joined = rows.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         .otherwise(F.lit(0.0)).alias(f"{c}_z") for c in FEATURES]
    return joined.select(*rows.columns, *z)


def scaled_features(user_metrics: DataFrame) -> DataFrame:
    """``user_id`` and the four z-scored spending features, one row per complete user metrics row."""
    return with_scaled_features(user_metrics).select("user_id", *Z_FEATURES)


def segments(user_metrics: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """k-means segments on the z-scores, numbered by ascending mean spend, with raw feature means."""
    scaled = cut(with_scaled_features(user_metrics))
    vectors = VectorAssembler(inputCols=Z_FEATURES, outputCol="_features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_c").fit(vectors)
    stats = model.transform(vectors).groupBy("_c").agg(
        F.count(F.lit(1)).alias("user_count"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES])
    order = stats.select("_c", "mean_total_spent").orderBy("mean_total_spent", "_c").collect()
    number = {row["_c"]: i for i, row in enumerate(order)}
    mapping = F.create_map(*[x for c, i in number.items() for x in (F.lit(c), F.lit(i))])
    return stats.select(F.element_at(mapping, F.col("_c")).cast("int").alias("cluster"),
                        F.col("user_count").cast("bigint"), *[f"mean_{c}" for c in FEATURES])


def activity_scores(user_metrics: DataFrame, max_iter: int = 10, reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression of ``is_active`` on the four features and score the same rows."""
    rows = cut(_complete(user_metrics).where(F.col("is_active").isin(0, 1))
               .select("user_id", "is_active", *FEATURES))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
        rows.withColumn("_label", F.col("is_active").cast("double")))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter,
                               regParam=reg, probabilityCol="_p").fit(vectors)
    scored = model.transform(vectors)
    p = vector_to_array("_p").getItem(1)
    return scored.select("user_id", F.col("is_active").cast("int"), p.alias("probability"),
                         (p > 0.5).cast("int").alias("prediction"))


def vehicle_type_examples(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals joined to their vehicles, labelled with a known vehicle type and complete features."""
    r = rentals.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "total_amount",
        exact_hours("rental_start_time", "rental_end_time").alias("duration_hours"),
        F.hour("rental_start_time").cast("double").alias("start_hour"))
    v = vehicles.where(F.col("vehicle_type").isin(*VEHICLE_TYPES)).select("vehicle_id", "vehicle_type")
    return (r.join(v, "vehicle_id", "inner")
            .where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")
                   & F.col("duration_hours").isNotNull() & F.col("start_hour").isNotNull())
            .select("vehicle_type", "total_amount", "duration_hours", "start_hour"))


def vehicle_type_accuracy(examples: DataFrame, seed: int = SEED, trees: int = 20) -> DataFrame:
    """Held-out accuracy of a random forest predicting vehicle type; one row of counts and accuracy.

    Examples are checkpointed before the 80/20 split so the split sees one
    fixed set of rows, however often it is read.
    """
    fixed = cut(examples)
    train, test = fixed.randomSplit([0.8, 0.2], seed=seed)
    indexer = StringIndexer(inputCol="vehicle_type", outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=["total_amount", "duration_hours", "start_hour"], outputCol="_features")
    label_model = indexer.fit(fixed)
    train_v = assembler.transform(label_model.transform(train))
    test_v = assembler.transform(label_model.transform(test))
    n_train = train_v.count()
    if n_train == 0:
        raise ValueError("no training examples")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, seed=seed)
    model = forest.fit(train_v)
    scored = model.transform(test_v)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("_label")).cast("double")).alias("accuracy")).select(
        F.lit(n_train).cast("bigint").alias("train_rows"), F.col("test_rows").cast("bigint"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))
