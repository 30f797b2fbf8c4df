"""Grade imputation: predict a grade A to E for silver products that lack one.

A multinomial logistic regression learns from products whose grade is
known.  The strongest feature is the product's earlier grade: the newest
valid grade among its raw rows other than the one silver kept (for a
product with a known grade that row holds the label, so it is left out).
The others are the two measures (missing values replaced by the training
median, with a flag for each) and hashed tokens of the cleaned category
list, brand list and name.  Training and scoring are Spark ML pipelines, so
both run on the executors.
"""

from __future__ import annotations

from datetime import datetime

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IndexToString, Imputer, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import RUN_TS
from larder.functions import text
from larder.plans.silver import silver_candidates
from larder.plans.warehouse import from_folder
from larder.schemas import LINEAGE_FIELDS
from larder.session import materialize

HASH_FEATURES = 1 << 12


def earlier_grades(raw: DataFrame) -> DataFrame:
    """``id, earlier_grade``: newest valid grade among an id's raw rows other than silver's row.

    Two grouped aggregates and a join, all combined map-side, so an id with
    a very large number of raw rows costs no more than one row per map task.
    """
    cands = silver_candidates(raw).select(F.col("__id").alias("id"),
                                          text.clean_grade("nutriscore_grade").alias("nutriscore_grade"),
                                          F.struct(*LINEAGE_FIELDS).alias("pos"))
    kept = cands.groupBy("id").agg(F.max("pos").alias("kept_pos"))
    older = (cands.where(F.col("nutriscore_grade").isNotNull()).join(kept, "id")
             .where(F.col("pos") != F.col("kept_pos")))
    return older.groupBy("id").agg(F.max_by("nutriscore_grade", "pos").alias("earlier_grade"))


def with_earlier_grade(silver: DataFrame, raw: DataFrame) -> DataFrame:
    return silver.join(earlier_grades(raw), "id", "left").withColumn(
        "earlier_grade", F.coalesce("earlier_grade", F.lit("none")))


def features(silver: DataFrame) -> DataFrame:
    tokens = F.concat(
        F.transform(F.split("categories", r"\s*,\s*"), lambda t: F.concat(F.lit("cat:"), t)),
        F.transform(F.split("brands", r"\s*,\s*"), lambda t: F.concat(F.lit("brand:"), t)),
        F.transform(F.split(F.lower("product_name"), " "), lambda t: F.concat(F.lit("name:"), t)))
    return silver.select(
        "id", "nutriscore_grade", "earlier_grade", "energy_100g", "sugars_100g",
        F.col("energy_100g").isNull().cast("double").alias("energy_missing"),
        F.col("sugars_100g").isNull().cast("double").alias("sugars_missing"),
        tokens.alias("tokens"))


def grade_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="earlier_grade", outputCol="earlier_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="earlier_idx", outputCol="earlier_vec", handleInvalid="keep"),
        Imputer(inputCols=["energy_100g", "sugars_100g"], outputCols=["energy_f", "sugars_f"],
                strategy="median"),
        HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["earlier_vec", "energy_f", "sugars_f", "energy_missing",
                                   "sugars_missing", "token_vec"],
                        outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ])


@dataclass
class GradeModel:
    labels: list[str]
    pipeline: PipelineModel


def train(silver: DataFrame) -> GradeModel:
    """Fit on silver products (with ``earlier_grade``) whose grade is known."""
    known = features(silver).where(F.col("nutriscore_grade").isNotNull())
    indexer = StringIndexer(inputCol="nutriscore_grade", outputCol="label").fit(known)
    return GradeModel(list(indexer.labels), grade_pipeline().fit(indexer.transform(known)))


def predict(model: GradeModel, rows: DataFrame) -> DataFrame:
    """``id, predicted_grade, confidence`` for each row."""
    scored = model.pipeline.transform(features(rows))
    to_grade = IndexToString(inputCol="prediction", outputCol="predicted_grade", labels=model.labels)
    return to_grade.transform(scored).select(
        "id", "predicted_grade", F.array_max(vector_to_array("probability")).alias("confidence"))


def impute_grades(silver: DataFrame, raw: DataFrame) -> DataFrame:
    # every fitted stage and the scoring read these rows again
    rows = materialize(with_earlier_grade(silver, raw), "grade-features")
    model = train(rows)
    return predict(model, rows.where(F.col("nutriscore_grade").isNull()))


def grade_imputation(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Predicted grades for silver products without a valid grade."""
    w = from_folder(spark, folder, run_ts)
    return impute_grades(w.silver_products, w.raw)
