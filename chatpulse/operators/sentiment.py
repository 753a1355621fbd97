"""Sentiment labelling: seeded draws without a model, or a user-supplied model.

A model maps one text to a list of results, each a mapping that may hold
``label`` and ``score``; the first result is used. Models run in Python
workers through an iterator pandas UDF: the model is built once per worker
from the user's factory, texts arrive in Arrow batches, repeated texts in a
batch are scored once, and null text yields null without a model call.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.draws import seeded_sentiment
from chatpulse.functions.text import decode_utf8
from chatpulse.sources.schemas import SCORED
from chatpulse.workers import worker_cache

Model = Callable[[str], Sequence[dict[str, Any]]]
ModelFactory = Callable[[], Model]


def random_sentiment(df: DataFrame, seed: int = 0, identity: Sequence[str] = ("id",), out: str = "sentiment") -> DataFrame:
    """Append a repeatable uniform draw of positive, negative or neutral.

    The draw depends on the seed and the row's identity columns only, so it
    survives retries and repartitioning; text is never used, as it repeats.
    """
    return df.withColumn(out, seeded_sentiment(seed, *[F.col(c) for c in identity]))


def _factory_key(factory: ModelFactory) -> str:
    """A key that is equal for copies of the same factory shipped to a worker."""
    return hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()


def _worker_model(factory: ModelFactory) -> Any:
    """Build the model once per Python worker process and reuse it across tasks."""
    cache = worker_cache("models")
    key = _factory_key(factory)
    model = cache.get(key)
    if model is None:
        model = factory()
        cache[key] = model
    return model


def _first_result(results: Any) -> dict[str, Any] | None:
    if results is None:
        return None
    if isinstance(results, dict):
        return results
    try:
        first = results[0]
    except (IndexError, KeyError, TypeError):
        return None
    return first if isinstance(first, dict) else None


def _score_texts(model: Any, texts: Iterable[str], batched: bool) -> list[dict[str, Any] | None]:
    texts = list(texts)
    if not texts:
        return []
    if batched:
        outputs = model(texts)
        return [_first_result(o) for o in outputs]
    return [_first_result(model(t)) for t in texts]


def _label_of(result: dict[str, Any] | None) -> str | None:
    if not result:
        return None
    label = result.get("label")
    return None if label is None else str(label)


def _score_of(result: dict[str, Any] | None) -> float | None:
    if not result:
        return None
    score = result.get("score")
    try:
        return None if score is None else float(score)
    except (TypeError, ValueError):
        return None


def _distinct_results(model: Any, texts: pd.Series, batched: bool) -> pd.Series:
    """Score the distinct non-null texts of a batch and map results back to rows."""
    present = texts.dropna()
    uniques = pd.unique(present)
    results = dict(zip(uniques, _score_texts(model, uniques, batched)))
    return texts.map(lambda t: results.get(t) if isinstance(t, str) else None)


def model_label(factory: ModelFactory, text: Column, batched: bool = False) -> Column:
    """The ``label`` of the model's first result for ``text`` (null for null text)."""

    @F.pandas_udf(T.StringType())
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _worker_model(factory)
        for texts in batches:
            yield _distinct_results(model, texts, batched).map(_label_of)

    # Repairing in the JVM keeps invalid bytes out of the Python workers; valid text is unchanged.
    return label(F.make_valid_utf8(text))


def model_labels(factories: Sequence[ModelFactory], text: Column) -> Column:
    """The labels that several models give ``text``, as ``struct<label0, label1, ...>``, in one Python pass."""
    kind = T.StructType([T.StructField(f"label{i}", T.StringType()) for i in range(len(factories))])

    @F.pandas_udf(kind)
    def labels(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = [_worker_model(factory) for factory in factories]
        for texts in batches:
            yield pd.DataFrame({f"label{i}": _distinct_results(m, texts, False).map(_label_of) for i, m in enumerate(models)})

    return labels(F.make_valid_utf8(text))


def model_agreement(records: DataFrame, first: ModelFactory, second: ModelFactory) -> DataFrame:
    """How often two models give broker records each pair of labels: label_a, label_b, records.

    Equal texts are brought together first, so each model sees a text once. A null value
    or a result without a label gives a null label, which counts like any other.
    """
    texts = records.groupBy(decode_utf8("value").alias("text")).agg(F.count(F.lit(1)).alias("n"))
    labelled = texts.select(model_labels([first, second], F.col("text")).alias("labels"), "n")
    pairs = labelled.groupBy(F.col("labels.label0").alias("label_a"), F.col("labels.label1").alias("label_b"))
    return pairs.agg(F.sum("n").alias("records"))


def model_result(factory: ModelFactory, text: Column, batched: bool = False) -> Column:
    """The model's whole first result as ``struct<label, score>`` (null for null text)."""

    @F.pandas_udf(SCORED)
    def result(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _worker_model(factory)
        for texts in batches:
            found = _distinct_results(model, texts, batched)
            frame = pd.DataFrame({"label": found.map(_label_of), "score": found.map(_score_of)})
            yield frame

    scored = result(F.make_valid_utf8(text))
    return F.when(text.isNotNull(), scored)


def add_sentiment(df: DataFrame, factory: ModelFactory, text_col: str = "content", out: str = "sentiment", batched: bool = False) -> DataFrame:
    """Append the label of the model's first result for ``text_col``."""
    return df.withColumn(out, model_label(factory, F.col(text_col), batched))


def add_scored_sentiment(df: DataFrame, factory: ModelFactory, text_col: str = "content", out: str = "sentiment", batched: bool = False) -> DataFrame:
    """Append the model's first result, label and score, as a struct; every other column is kept."""
    return df.withColumn(out, model_result(factory, F.col(text_col), batched))


def label_records(records: DataFrame, seed: int = 0, factory: ModelFactory | None = None, out: str = "sentiment", batched: bool = False) -> DataFrame:
    """Label broker records: decoded ``value`` text plus a sentiment.

    Without a model the label is the seeded draw on the record's identity
    (topic, partition, offset); with one it is the model's label for the
    text, decoded as UTF-8 with invalid bytes repaired. A ``batched`` model
    takes a list of texts and returns a result for each.
    """
    decoded = records.withColumn("value", decode_utf8("value"))
    if factory is None:
        return random_sentiment(decoded, seed, ("topic", "partition", "offset"), out)
    return decoded.withColumn(out, model_label(factory, F.col("value"), batched))
