"""Sentiment models for the labelling operators.

Any callable ``text -> [{"label": ..., "score": ...}, ...]`` works; pass a
zero-argument factory so each Python worker builds its own copy. The
:class:`KeywordSentiment` model is a small keyword scorer used to exercise
the pipelines without downloading a network model; it says little about
real sentiment. :func:`transformers_factory` wraps a Hugging Face pipeline
when the ``transformers`` package is installed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

# Words that count as positive, across the chat's languages (en, es, pt, fr, de, it, ja, ko).
POSITIVE_WORDS = frozenset(
    """
    good great love nice awesome amazing gg wp lol lmao pog poggers hype win wins won best cool
    fun happy thanks thank beautiful clutch insane based goat fire yes up
    bueno buena genial gracias increible amor bom boa obrigado legal lindo bien bravo
    super merci génial gut toll danke schön klasse bello bellissimo grazie
    最高 すごい 好き ありがとう 좋아 최고 감사
    """.split()
)

# Words that count as negative, across the same languages.
NEGATIVE_WORDS = frozenset(
    """
    bad hate awful terrible worst lose lost loss trash sad boring cringe noob sucks fail
    fails wtf ugh toxic rip down no
    malo mala odio horrible peor ruim chato triste mal nul nulle mauvais schlecht scheiße
    langweilig brutto pessimo triste 最悪 嫌い 싫어 최악
    """.split()
)

# Emoji that count as positive or negative.
POSITIVE_EMOJI = frozenset("😀😃😄😁😆😊😍🥰😎👍❤🔥🎉💯👏")
NEGATIVE_EMOJI = frozenset("😞😠😡😢😭👎💀🤮😤😩")

_WORD = re.compile(r"\w+", re.UNICODE)


class KeywordSentiment:
    """Three-class keyword scorer: positive, neutral or negative with a score in [0, 1]."""

    def __call__(self, text: str) -> list[dict]:
        lowered = text.casefold()
        words = _WORD.findall(lowered)
        pos = sum(w in POSITIVE_WORDS for w in words) + sum(ch in POSITIVE_EMOJI for ch in text)
        neg = sum(w in NEGATIVE_WORDS for w in words) + sum(ch in NEGATIVE_EMOJI for ch in text)
        if pos == neg:
            return [{"label": "neutral", "score": 0.5 if pos else 0.6}]
        label = "positive" if pos > neg else "negative"
        margin = abs(pos - neg) / (pos + neg)
        return [{"label": label, "score": round(0.5 + 0.5 * margin, 4)}]


# Words that decide the label of the short word model, positive ones first.
SHORT_POSITIVE = frozenset("nice love best win gg".split())
SHORT_NEGATIVE = frozenset("bad lose worst scared fake".split())


class ShortWordSentiment:
    """Positive if a text has one of five words, else negative if it has one of five others, else neutral."""

    def __call__(self, text: str) -> list[dict]:
        words = {word.lower() for word in re.findall("[A-Za-z]+", text)}
        label = "positive" if words & SHORT_POSITIVE else "negative" if words & SHORT_NEGATIVE else "neutral"
        return [{"label": label, "score": 1.0}]


_TERM = re.compile(r"[a-z]+|[^\sa-z]")


def terms(text: str) -> list[str]:
    """The distinct terms of a text: runs of the letters a to z in lower case, and each other character by itself.

    Single characters stand for words where a script has no spaces, and for emoji.
    """
    return sorted(set(_TERM.findall(text.lower())))


class TermWeights:
    """A linear model: each label starts with a weight of its own and gains that of every term in the text."""

    def __init__(self, start: Mapping[str, float], weights: Mapping[str, Sequence[float]]):
        self.labels, self.start, self.weights = list(start), list(start.values()), weights

    def __call__(self, text: str) -> list[dict]:
        known = [self.weights[term] for term in terms(text) if term in self.weights]
        sums = [math.fsum(parts) for parts in zip(self.start, *known)]
        best = max(range(len(sums)), key=sums.__getitem__)
        return [{"label": self.labels[best], "score": 1 / math.fsum(math.exp(s - sums[best]) for s in sums)}]


def short_word_factory() -> Callable[[str], list[dict]]:
    """Factory for :class:`ShortWordSentiment`, built on each worker."""
    return ShortWordSentiment()


def keyword_factory() -> Callable[[str], list[dict]]:
    """Factory for :class:`KeywordSentiment`, built on each worker."""
    return KeywordSentiment()


def transformers_factory(model_name: str) -> Callable[[], Callable]:
    """Factory for a Hugging Face ``sentiment-analysis`` pipeline, built on each worker."""

    def build():
        from transformers import pipeline

        return pipeline("sentiment-analysis", model=model_name, truncation=True)

    return build
