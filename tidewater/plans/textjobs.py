"""Text-model jobs: clean posts, profile lengths, split, encode, train and score a classifier."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import text as tx
from tidewater.operators import profile, projection, textmodel
from tidewater.session import materialize, ship_package, work_dir
from tidewater.sources.tables import Tables


def post_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return textmodel.clean_posts(Tables(spark, root).posts)


def text_length_profile(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Distribution of cleaned lengths and its exact 99th percentile (the model's sequence length)."""
    lengths = materialize(post_cleaning(spark, root).where(F.col("clean").isNotNull())
                          .select(F.length("clean").cast("int").alias("len")))
    p99 = profile.exact_percentiles(lengths, "len", [q])[0]
    return lengths.groupBy("len").agg(F.count(F.lit(1)).alias("n")).withColumn("p99", F.lit(p99).cast("double"))


def layer_projection_trim(spark: SparkSession, root: str, size: int = 8) -> DataFrame:
    """Plot data of a text model's layers: hidden states on each layer's two main axes, without its outliers."""
    t = Tables(spark, root)
    points = materialize(projection.project_groups(textmodel.hidden_states(t.token_scores, size), "layer"))
    kept = profile.quantile_box(points, ["x", "y"], by=["layer"])
    labels = t.posts.select(F.col("post_id").alias("doc_id"), F.when(F.col("sentiment") == 4, 1).otherwise(F.col("sentiment")).alias("sentiment"))
    return kept.join(labels, "doc_id", "left").select("doc_id", "layer", "x", "y", "sentiment")


def sentiment_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return textmodel.stratified_split(textmodel.labelled(Tables(spark, root).posts), seed=seed)


def run_text_encoding(spark: SparkSession, root: str, out_dir: str, max_len: int = 150) -> DataFrame:
    """Build the vocabulary table, write it, and encode every cleaned post against it."""
    cleaned = materialize(post_cleaning(spark, root))
    textmodel.build_vocabulary(cleaned).write.parquet(f"{out_dir}/vocabulary")
    vocab = spark.read.parquet(f"{out_dir}/vocabulary")
    return textmodel.encode(cleaned, vocab, max_len)


def text_encoding(spark: SparkSession, root: str, max_len: int = 150) -> DataFrame:
    return run_text_encoding(spark, root, work_dir(spark, "text-encoding"), max_len)


def head_per_class(spark: SparkSession, root: str) -> DataFrame:
    posts = Tables(spark, root).posts
    rows = posts.select("post_id", textmodel.binary_label().alias("label"),
                        tx.clean_social_text("text").alias("clean"))
    return textmodel.head_per_class(rows.where(F.col("clean").isNotNull()))


def subword_merge(spark: SparkSession, root: str) -> DataFrame:
    return textmodel.merge_subwords(Tables(spark, root).token_scores)


def saliency_normalize(spark: SparkSession, root: str) -> DataFrame:
    return textmodel.saliency(Tables(spark, root).token_scores)


# ---------------------------------------------------------------- classifier

def train_classifier(train: DataFrame, num_features: int = 1 << 18, reg: float = 0.01) -> PipelineModel:
    """Tokenize, hash term frequencies, weight by IDF and fit a logistic regression."""
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="clean", outputCol="words", pattern=r"(?U)\s+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipe.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Two logits per row (the model's raw margins) and the predicted class."""
    out = model.transform(rows).withColumn("raw", vector_to_array("rawPrediction"))
    l0, l1 = F.col("raw")[0], F.col("raw")[1]
    return out.select("post_id", "label", l0.alias("logit_0"), l1.alias("logit_1"),
                      F.when(l1 > l0, 1).otherwise(0).cast("int").alias("predicted"))


def run_sentiment_training(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> tuple[DataFrame, dict]:
    """Clean, split, train on the train part, save the model, and score the test part."""
    rows = materialize(textmodel.labelled(Tables(spark, root).posts))
    split = textmodel.stratified_split(rows, seed=seed)
    data = materialize(rows.join(split.select("post_id", "part"), "post_id"))
    p99 = profile.exact_percentiles(data.select(F.length("clean").alias("len")), "len", [0.99])[0]
    model = train_classifier(data.where(F.col("part") == "train"))
    model.write().save(f"{out_dir}/model")
    scored = materialize(score(model, data.where(F.col("part") == "test")))
    metrics = textmodel.classification_metrics(scored).first().asDict()
    metrics["p99_length"] = p99
    spark.createDataFrame([metrics]).write.json(f"{out_dir}/metrics")
    return scored, metrics


def sentiment_model_training(spark: SparkSession, root: str) -> DataFrame:
    scored, _ = run_sentiment_training(spark, root, work_dir(spark, "sentiment-model"))
    return scored


# ---------------------------------------------------------------- batch embedding

def hashed_text_model(dim: int = 32, layers: int = 2, seed: int = 7):
    """A small stand-in text model: hashed bag-of-words through fixed random layers.

    Returns ``make_model`` for ``embed_batches``: each call builds the model once per
    Python worker; the model maps a batch of texts to (batch, layers × dim) floats.
    """
    def make_model():
        rng = np.random.default_rng(seed)
        weights = [rng.standard_normal((dim, dim)).astype(np.float32) / np.sqrt(dim) for _ in range(layers)]

        def predict(texts: np.ndarray) -> np.ndarray:
            x = np.zeros((len(texts), dim), dtype=np.float32)
            for i, t in enumerate(texts):
                for w in str(t).lower().split():
                    x[i, zlib.crc32(w.encode('utf-8')) % dim] += 1.0
            outs = []
            h = x
            for W in weights:
                h = np.tanh(h @ W)
                outs.append(h)
            return np.concatenate(outs, axis=1)
        return predict
    return make_model


def embed_batches(df: DataFrame, text_col: str, make_model, width: int, batch_size: int = 128) -> DataFrame:
    """Run a caller's model over ``text_col`` in Arrow batches; one flat float vector per row."""
    ship_package(df.sparkSession)
    udf = predict_batch_udf(make_model, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                            input_tensor_shapes=None)
    return df.withColumn("embedding", udf(F.col(text_col)))


def batch_embedding(spark: SparkSession, root: str, dim: int = 32, layers: int = 2) -> DataFrame:
    """One vector per post and layer from the stand-in text model, in batches of 128."""
    cleaned = post_cleaning(spark, root).where(F.col("clean").isNotNull())
    emb = embed_batches(cleaned, "clean", hashed_text_model(dim, layers), dim * layers)
    return emb.select("post_id", F.posexplode(F.expr(
        f"transform(sequence(0, {layers - 1}), l -> slice(embedding, l * {dim} + 1, {dim}))")).alias("layer", "vector"))
