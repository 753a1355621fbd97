"""Training and testing a small sentiment model for live chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.models import short_word_factory
from chatpulse.operators.distilling import fit_term_weights, labelled_texts, save_term_weights, term_weights_factory
from chatpulse.operators.sentiment import ModelFactory, model_label
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables


def distilled_sentiment_model_job(
    spark: SparkSession, tables_dir: str, factory: ModelFactory = short_word_factory, model_dir: str | None = None
) -> DataFrame:
    """Teach a small model the labels of ``factory``'s and compare both on texts first seen on the last day.

    Returns content, messages, label and learned_label of those texts; all others are learned
    from. The model is saved in ``model_dir`` (by default a new work folder), from where
    ``term_weights_factory`` loads it for ``chat_to_decisions_with_model_job`` and the like.
    Without texts to learn from no model is saved and learned_label is null.
    """
    use_utc(spark)
    labelled = labelled_texts(tables.chat_messages(spark, tables_dir), factory)
    # Stored, so that the slow classifier runs once however often the fit reads its labels.
    texts = tables.written(labelled, work_dir(spark, "labelled_texts"))
    last_day = texts.agg(F.max("last_day")).first()[0]
    model = fit_term_weights(texts.where(F.col("first_day") < F.lit(last_day)))
    learned = F.lit(None).cast("string")
    if model:
        model_dir = model_dir or work_dir(spark, "sentiment_model")
        save_term_weights(spark, model, model_dir)
        learned = model_label(term_weights_factory(spark, model_dir), F.col("content"))
    return texts.where(F.col("first_day") == F.lit(last_day)).select("content", "messages", "label", learned.alias("learned_label"))
