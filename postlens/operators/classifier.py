"""A trained sentiment classifier for post text, as a Spark ML pipeline.

Features are the post's keywords (hashed term counts) and its lexicon evidence
(positive and negative hits and the three-way lexicon label), so the model
starts from what the lexicon knows and learns the words it misses.  Training
is multinomial logistic regression; the fitted pipeline is saved and can score
batch or streaming posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml import functions as vector
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = ("negative", "neutral", "positive")
HASH_FEATURES = 1 << 14
# Lexicon features are scaled up so that, under one L2 penalty, leaning on them
# costs less than leaning on single words: with few labels the model stays close
# to the lexicon and departs from it only where many examples agree.
LEXICON_SCALE = 8.0
REG_PARAM = 0.3
LEXICON_FEATURES = ["lexicon_negative", "lexicon_neutral", "lexicon_positive", "pos_hits_d", "neg_hits_d"]


def with_features_input(posts: DataFrame) -> DataFrame:
    """Columns the pipeline reads; ``posts`` carries keywords, pos_hits and neg_hits."""
    lexicon_class = (F.when(F.col("pos_hits") > F.col("neg_hits"), 2)
                     .when(F.col("pos_hits") < F.col("neg_hits"), 0).otherwise(1))
    # Plain numbers need no sizing, so the pipeline also takes empty tables and streams.
    values = [(lexicon_class == i).cast("double") for i in range(3)] + [F.col("pos_hits"), F.col("neg_hits")]
    return posts.withColumns({name: value.cast("double") * LEXICON_SCALE for name, value in zip(LEXICON_FEATURES, values)})


def label_index(gold: str = "gold"):
    return (F.when(F.col(gold) == "negative", 0.0).when(F.col(gold) == "neutral", 1.0)
            .when(F.col(gold) == "positive", 2.0))


def build_pipeline(reg_param: float = REG_PARAM) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="keywords", outputCol="terms_tf", numFeatures=HASH_FEATURES, binary=True),
        VectorAssembler(inputCols=["terms_tf", *LEXICON_FEATURES],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=60, regParam=reg_param, elasticNetParam=0.0, standardization=False),
    ])


def train(examples: DataFrame, reg_param: float = REG_PARAM) -> PipelineModel:
    """Fit on examples holding gold, keywords, pos_hits and neg_hits."""
    prepared = with_features_input(examples).withColumn("label", label_index())
    return build_pipeline(reg_param).fit(prepared)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted`` (a class name) and ``confidence`` (its probability)."""
    scored = model.transform(with_features_input(posts))
    names = F.array(*[F.lit(c) for c in CLASSES])
    return (scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1))
            .withColumn("confidence", F.array_max(vector.vector_to_array("probability")))
            .drop("terms_tf", "features", "rawPrediction", "probability", "prediction",
                  *LEXICON_FEATURES))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
