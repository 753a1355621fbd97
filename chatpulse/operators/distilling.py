"""A small sentiment model that learns from the labels of a slow one.

A large classifier cannot keep up with live chat. It labels stored texts once,
and a linear model over their terms is fitted to those labels. The small model
is a few numbers per term, so it is saved as a table and labels a text in
microseconds wherever a model can be given.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.models import TermWeights, terms
from chatpulse.operators.messages import drop_echo
from chatpulse.operators.sentiment import ModelFactory, model_label

#: The model knows at most this many terms, those found in the most texts. It bounds what is sent to each task.
VOCABULARY = 50_000
MODEL_SCHEMA = "label string, term string, weight double"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _terms(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(terms)


def labelled_texts(messages: DataFrame, factory: ModelFactory) -> DataFrame:
    """Each distinct text of the non-echo messages with a time: content, messages, first_day, last_day, label.

    Equal texts are brought together first, so the classifier sees each once. Days are those of
    the session time zone.
    """
    rows = drop_echo(messages).where(F.col("content").isNotNull() & F.col("timestamp").isNotNull())
    texts = rows.groupBy("content").agg(
        F.count(F.lit(1)).alias("messages"),
        F.to_date(F.min("timestamp")).alias("first_day"),
        F.to_date(F.max("timestamp")).alias("last_day"),
    )
    return texts.withColumn("label", model_label(factory, F.col("content")))


def fit_term_weights(texts: DataFrame, vocabulary: int = VOCABULARY) -> TermWeights | None:
    """Fit a linear model to texts and their labels (content, label); None if no text has a label.

    The table is read several times, so it should be a stored one. With a single label, or texts
    without terms, the model always gives the most frequent label.
    """
    known = texts.where(F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().orderBy("label").collect()}
    if not counts:
        return None
    rows = known.select(
        (F.array_position(F.array(*map(F.lit, counts)), F.col("label")) - 1).cast("double").alias("label"),
        _terms("content").alias("terms"),
    )
    if len(counts) == 1 or rows.where(F.size("terms") > 0).isEmpty():
        return TermWeights(counts, {})
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocabulary, binary=True).fit(rows)
    # A slight penalty keeps the weights finite where terms tell the labels apart without error.
    fitted = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=100).fit(counter.transform(rows))
    weights = fitted.coefficientMatrix.toArray().T.tolist()
    return TermWeights(dict(zip(counts, fitted.interceptVector.toArray().tolist())), dict(zip(counter.vocabulary, weights)))


def save_term_weights(spark: SparkSession, model: TermWeights, path: str) -> None:
    """Write a model as a Parquet table of label, term and weight; the null term holds a label's own weight."""
    rows = [(label, None, float(weight)) for label, weight in zip(model.labels, model.start)]
    rows += [(label, term, w) for term, each in model.weights.items() for label, w in zip(model.labels, each)]
    spark.createDataFrame(rows, MODEL_SCHEMA).write.parquet(path)


def term_weights_factory(spark: SparkSession, path: str) -> ModelFactory:
    """A factory of the model saved at ``path``, for every job that takes a sentiment model."""
    start: dict[str, float] = {}
    by_term: dict[str, dict[str, float]] = {}
    for label, term, weight in spark.read.schema(MODEL_SCHEMA).parquet(path).collect():
        (start if term is None else by_term.setdefault(term, {}))[label] = weight
    start = dict(sorted(start.items()))
    model = TermWeights(start, {term: [each[label] for label in start] for term, each in by_term.items()})
    return lambda: model
