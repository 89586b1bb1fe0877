"""Learning product categories from the labelled catalogue (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(*cols: str) -> F.Column:
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def category_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Words and word pairs, hashed and IDF-weighted, into multinomial naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
    ])


def learn_item_category(items: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Train on items with a category, predict one for every cleaned feed row.

    Training reads brand, item name and description; prediction reads the feed
    row's brand, description, expanded and POS texts.  Case does not matter.
    """
    train = items.where(F.col("item_group").isNotNull()).select(
        _text("brand", "item_name", "description").alias("text"), F.col("item_group").alias("label_text"))
    model = category_pipeline().fit(train)
    labels = model.stages[0].labels
    rows = feed_rows.select("feed_row", _text("brand", "description", "expanded", "pos").alias("text"),
                            F.lit(labels[0]).alias("label_text"))
    pred = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels).transform(pred)
    return named.select("feed_row", "predicted_group",
                        F.array_max(vector_to_array("probability")).alias("confidence"))
