"""Model jobs: predict days to completion, and assign a category from a listing's text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.jobs.common import fresh_store
from handloom.plans import models as M
from handloom.plans.report import enrich_facts
from handloom.sources.tables import read_table, read_warehouse

TRAIN_BEFORE = "2024-07-01"
PREDICT_FROM, PREDICT_TO = "2024-07-01", "2024-09-30"


def completion_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on done orders created before July 2024; predict days to completion for done orders
    created July to September 2024 (whose true days are known, so the error can be measured). The
    trained model is saved in the run folder."""
    features = M.completion_features(enrich_facts(read_warehouse(spark, data_dir)))
    train = M.labelled_completions(features).filter(F.col("order_created_date") < F.lit(TRAIN_BEFORE).cast("date"))
    target = M.labelled_completions(features).filter(
        F.col("order_created_date").between(F.lit(PREDICT_FROM).cast("date"), F.lit(PREDICT_TO).cast("date")))
    store = fresh_store(spark, "completion_days_model")
    M.MedianDaysModel().fit(train).save(f"{store.root}/model")
    saved = M.MedianDaysModel.load(spark, f"{store.root}/model")
    scored = saved.transform(target.drop("order_completion_date", "order_status", "label"))
    return scored.select("order_id", F.col("prediction").cast("double").alias("predicted_days"))


def category_from_description_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on categorised listings whose id does not end in 0; predict the category of those whose
    id ends in 0 from name and description only. The trained pipeline is saved in the run folder."""
    products = read_table(spark, data_dir, "d_product").filter(F.col("product_type").isNotNull())
    rows = products.select("product_id", "product_type", M.listing_text().alias("text"))
    held_out = F.pmod(F.col("product_id"), F.lit(10)) == 0
    store = fresh_store(spark, "category_from_description_model")
    model = M.category_pipeline().fit(rows.filter(~held_out))
    model.write().save(f"{store.root}/model")
    saved = PipelineModel.load(f"{store.root}/model")
    scored = M.decode_category(saved, saved.transform(rows.filter(held_out).drop("product_type")))
    return scored.select("product_id", "predicted_type")
