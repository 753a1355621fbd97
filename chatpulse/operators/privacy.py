"""Stable pseudonyms in place of chatters' names, also where other messages mention them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.operators.joins import bounded_broadcast

NAME = "[A-Za-z0-9_]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _small(name: Column | str) -> Column:
    """A name with A to Z in lower case, all else as it is."""
    return F.translate(name, _CAPITALS, _CAPITALS.lower())


def _pseudonyms(secret: str):
    """Two functions that know the secret, which so stands in no query plan: for a name, and for names in a text."""

    def pseudonym(name: str) -> str:
        from hashlib import sha256

        small = name.translate({code: code + 32 for code in range(65, 91)})
        return "user_" + sha256(f"{secret}|{small}".encode()).hexdigest()[:16]

    def replaced(text: str, names) -> str:
        import re

        known = set(names if names is not None else ())

        def swap(found: re.Match) -> str:
            at, name = found.groups()
            return at + pseudonym(name) if at or name.lower() in known else found[0]

        return re.sub(f"(@?)({NAME})", swap, text)

    @F.pandas_udf(T.StringType())
    def of_names(names: pd.Series) -> pd.Series:
        return names.map(pseudonym, na_action="ignore").astype(object)

    @F.pandas_udf(T.StringType())
    def in_texts(texts: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else replaced(t, n) for t, n in zip(texts, names)], dtype=object)

    return of_names, in_texts


def shareable_chat(messages: DataFrame, secret: str) -> DataFrame:
    """The chat without names: channel, timestamp, author and content with pseudonyms.

    A word of letters, digits and underscores is replaced if any author of the table has that
    name, or if it follows ``@``. The words of each distinct text are looked up among the
    authors once, so no task holds all names.
    """
    of_names, in_texts = _pseudonyms(secret)
    authors = bounded_broadcast(messages.where("author is not null").select(_small("author").alias("name")).distinct())
    texts = messages.select("content").where(F.col("content").rlike(NAME)).distinct()
    words = texts.select("content", F.explode(F.array_distinct(F.regexp_extract_all(_small("content"), F.lit(f"({NAME})")))).alias("name"))
    named = words.join(authors, "name", "left_semi").groupBy("content").agg(F.collect_set("name").alias("names"))
    rows = messages.select("channel", "timestamp", "author", "content").join(named, "content", "left")
    return rows.select("channel", "timestamp", of_names("author").alias("author"), in_texts("content", "names").alias("content"))
