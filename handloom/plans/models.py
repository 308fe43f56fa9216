"""Models for the warehouse: days to completion, and category from listing text.

Both are trained and applied on the cluster (grouped aggregations, a Spark ML pipeline) and saved
so that later runs can score new rows without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import age_years, days_between

# Columns a completion-days prediction may use: known when the order is placed.
COMPLETION_FEATURES = ["product_type", "product_price"]


def completion_features(enriched: DataFrame) -> DataFrame:
    """Order features known at creation, plus the label (days to completion) where it is known."""
    return enriched.select(
        "order_id", "order_created_date", "order_status", "order_completion_date",
        F.coalesce(F.col("product_type"), F.lit("unknown")).alias("product_type"),
        F.col("craftsman_id").cast("string").alias("craftsman_key"),
        F.col("product_price").cast("double").alias("product_price"),
        F.month("order_created_date").cast("double").alias("created_month"),
        F.dayofweek("order_created_date").cast("double").alias("created_dow"),
        F.coalesce(age_years("customer_birthday", "order_created_date"), F.lit(-1)).cast("double").alias("customer_age"),
        days_between("order_completion_date", "order_created_date").cast("double").alias("label"))


def labelled_completions(features: DataFrame) -> DataFrame:
    """Orders that are exactly 'done' with both dates."""
    return features.filter((F.col("order_status") == schemas.STATUS_DONE) & F.col("label").isNotNull())


class MedianDaysModel:
    """Predict days to completion as the median of similar past orders.

    Mean absolute error is smallest at the median, so the model learns, with one grouped
    ``percentile`` aggregation each, the median days per (product type, price band), per product
    type and overall; a prediction uses the most specific group with at least ``min_support``
    training orders. Craftsman, calendar and customer features were tried and only added noise:
    completion time is driven by what is made.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, price_band: float = 50.0, min_support: int = 20):
        self.tables = tables or {}
        self.price_band = price_band
        self.min_support = min_support

    def _band(self) -> Column:
        return F.floor(F.col("product_price") / F.lit(self.price_band)).cast("bigint")

    def fit(self, train: DataFrame) -> "MedianDaysModel":
        rows = train.withColumn("price_band", self._band())
        med = F.percentile("label", 0.5).alias("median_days")
        support = F.count(F.lit(1)).alias("support")
        self.tables = {
            "by_type_band": rows.groupBy("product_type", "price_band").agg(med, support)
            .filter(F.col("support") >= self.min_support),
            "by_type": rows.groupBy("product_type").agg(med, support).filter(F.col("support") >= self.min_support),
            "overall": rows.agg(med, support),
        }
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        banded = rows.withColumn("price_band", self._band())
        fine = self.tables["by_type_band"].select("product_type", "price_band", F.col("median_days").alias("_fine"))
        coarse = self.tables["by_type"].select("product_type", F.col("median_days").alias("_coarse"))
        overall = self.tables["overall"].first()["median_days"]
        scored = banded.join(fine, ["product_type", "price_band"], "left").join(coarse, "product_type", "left")
        return scored.withColumn("prediction", F.coalesce("_fine", "_coarse", F.lit(overall)).cast("double")) \
            .drop("_fine", "_coarse", "price_band")

    def save(self, path: str) -> None:
        for name, table in self.tables.items():
            table.write.parquet(f"{path}/{name}")
        spark = next(iter(self.tables.values())).sparkSession
        spark.createDataFrame([(self.price_band, self.min_support)], "price_band DOUBLE, min_support INT") \
            .write.parquet(f"{path}/params")

    @classmethod
    def load(cls, spark, path: str) -> "MedianDaysModel":
        params = spark.read.parquet(f"{path}/params").first()
        tables = {n: spark.read.parquet(f"{path}/{n}") for n in ("by_type_band", "by_type", "overall")}
        return cls(tables, params["price_band"], params["min_support"])


def listing_text(col_name: str = "product_name", col_desc: str = "product_description"):
    """Name and description as one lower-cased, trimmed text (case and surrounding spaces never matter)."""
    parts = [F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))) for c in (col_name, col_desc)]
    return F.trim(F.concat_ws(" ", *parts))


def category_pipeline(num_features: int = 1 << 15) -> Pipeline:
    """Words of the listing text, hashed term frequencies with IDF weights, multinomial logistic
    regression, and the predicted index turned back into the category name."""
    label = StringIndexer(inputCol="product_type", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.001,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[label, tokens, tf, idf, lr])


def decode_category(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
