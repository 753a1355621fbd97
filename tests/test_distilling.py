"""The small sentiment model against plain Python, its laws, and its use in the decision job."""

import datetime as dt
import os
from collections import Counter

from chatpulse.models import ShortWordSentiment, short_word_factory
from chatpulse.operators.distilling import term_weights_factory
from chatpulse.plans import decisions
from chatpulse.plans.distilling import distilled_sentiment_model_job
from chatpulse.sources import schemas, tables


def seen_texts(spark, folder):
    """Per text its number of messages and first day, and the last day of all."""
    rows = [r for r in tables.chat_messages(spark, folder).collect() if r.echo is not True and r.content is not None and r.timestamp]
    first = {}
    for r in rows:
        day = r.timestamp.astimezone(dt.timezone.utc).date()
        first[r.content] = min(day, first.get(r.content, day))
    return Counter(r.content for r in rows), first, max(r.timestamp.astimezone(dt.timezone.utc).date() for r in rows)


def chat(spark, folder, rows):
    """Store made-up messages (content, day of March 2026) as the chat table."""
    made = [
        {"id": str(i), "content": text, "timestamp": dt.datetime(2026, 3, day, 12), "received_at": dt.datetime(2026, 3, day, 12)}
        for i, (text, day) in enumerate(rows)
    ]
    made = [tuple(row.get(name) for name in schemas.CHAT_MESSAGE.names) for row in made]
    spark.createDataFrame(made, schemas.CHAT_MESSAGE).write.parquet(os.path.join(folder, "chat_messages.parquet"))


def test_held_out_texts_have_both_labels_and_those_mostly_agree(spark, any_dir):
    counts, first, last = seen_texts(spark, any_dir)
    got = distilled_sentiment_model_job(spark, any_dir).collect()
    teacher = ShortWordSentiment()
    expected = {(text, n, teacher(text)[0]["label"]) for text, n in counts.items() if first[text] == last}
    assert {(r.content, r.messages, r.label) for r in got} == expected and len(got) == len(expected)
    if len(counts) - len(got) >= 2000:
        assert sum(r.label == r.learned_label for r in got) >= 0.9 * len(got)


def test_labels_of_held_out_texts_teach_nothing(spark, sf001):
    _, first, last = seen_texts(spark, sf001)
    hidden = {text for text, day in first.items() if day == last}

    def contrary():
        teacher = ShortWordSentiment()
        return lambda text: [{"label": "odd"}] if text in hidden else teacher(text)

    plain, odd = ({r.content: r for r in distilled_sentiment_model_job(spark, sf001, f).collect()} for f in (short_word_factory, contrary))
    assert {r.label for r in odd.values()} == {"odd"}
    assert {k: r.learned_label for k, r in plain.items()} == {k: r.learned_label for k, r in odd.items()}


def test_small_inputs_have_defined_results(spark, scratch_dir):
    cases = {
        "nothing": ([], []),
        "one day": ([("gg", 1), ("bad", 1)], [None, None]),
        "one label": ([("hello", 1), ("bad", 2)], ["neutral"]),
        "no terms": ([(" ", 1), ("  ", 1), ("gg", 2)], ["neutral"]),
    }
    for name, (rows, learned) in cases.items():
        folder = os.path.join(scratch_dir, name.replace(" ", "-"))
        chat(spark, folder, rows)
        assert [r.learned_label for r in distilled_sentiment_model_job(spark, folder).collect()] == learned, name


def test_the_saved_model_decides_in_place_of_the_classifier(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    distilled_sentiment_model_job(spark, sf001, model_dir=path)
    factory = term_weights_factory(spark, path)
    result = factory()("gg, what a nice win 👏")[0]
    assert result["label"] == "positive" and 0 < result["score"] <= 1
    by_small = decisions.chat_to_decisions_with_model_job(spark, sf001, factory=factory).collect()
    by_large = decisions.chat_to_decisions_with_model_job(spark, sf001, factory=short_word_factory).collect()
    assert {r.key for r in by_small} == {r.key for r in by_large} and by_small
