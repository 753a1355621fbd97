"""Buttons, decision payloads and key presses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatpulse.functions.draws import pick, seeded_hash
from chatpulse.functions.text import parse_whole_json

# Controller buttons for each sentiment; any other label draws from both pools.
POSITIVE_BUTTONS = ("up", "right", "A")
NEGATIVE_BUTTONS = ("down", "left", "B")
ALL_BUTTONS = POSITIVE_BUTTONS + NEGATIVE_BUTTONS

# Emulator key pressed for each button.
BUTTON_KEYS = {"up": "up", "down": "down", "left": "left", "right": "right", "A": "x", "B": "z"}


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def button_pool(sentiment: Column) -> Column:
    """The buttons a label may press, matched case-sensitively."""
    return (
        F.when(sentiment == "positive", _lit_array(POSITIVE_BUTTONS))
        .when(sentiment == "negative", _lit_array(NEGATIVE_BUTTONS))
        .otherwise(_lit_array(ALL_BUTTONS))
    )


def seeded_button(sentiment: Column, seed: int, *identity: Column) -> Column:
    """A button from the label's pool, drawn from the seed and the decision's identity."""
    return pick(button_pool(sentiment), seeded_hash(seed, *identity))


def encode_decision(sentiment: Column, button: Column) -> Column:
    """``{"avg_sentiment":...,"button":...}`` with a null label written as JSON null."""
    return F.to_json(
        F.create_map(F.lit("avg_sentiment"), sentiment, F.lit("button"), button)
    )


def button_to_key(button: Column) -> Column:
    """The key a button presses; anything outside the six buttons gives null."""
    mapping = F.create_map(*[F.lit(x) for kv in BUTTON_KEYS.items() for x in kv])
    return F.try_element_at(mapping, button)


def json_string_field(variant: Column, field: str) -> Column:
    """A JSON object's field when it holds a string, else null."""
    value = F.try_variant_get(variant, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_json_object(variant: Column) -> Column:
    """True when a parsed JSON value is an object (a cast, cheaper than describing its schema)."""
    return F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()


def decode_decision(payload: Column) -> Column:
    """``struct<avg_sentiment, button>`` from a decision payload's text.

    Fields are taken only when they hold JSON strings; the struct is null
    when the text is not a JSON object.
    """
    parsed = parse_whole_json(payload)
    return F.when(
        is_json_object(parsed),
        F.struct(
            json_string_field(parsed, "avg_sentiment").alias("avg_sentiment"),
            json_string_field(parsed, "button").alias("button"),
        ),
    )
