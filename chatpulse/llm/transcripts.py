"""Chat transcripts to turns: a hidden Markov model finds who speaks each line.

What is seen of a line is a speaker marker, if it has one, and its length; a
blank line before it makes a change of speaker likelier. The model is counted
from lines whose speaker is known. Long conversations are decoded in chunks:
each chunk is first reduced to the best score between any two roles, a chain of
these gives the roles at the chunk borders, and the chunks are then decoded alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored

ROLES = ("system", "user", "assistant")
#: Names that transcripts put before a turn.
MARKERS = {
    "system": ("system", "instruction", "instructions"),
    "user": ("user", "human", "prompter", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a"),
}
LENGTHS = 16
CHUNK_LINES = 2000
#: Chunks decoded side by side.
TOGETHER = 2000
_NAMES = "|".join(name for names in MARKERS.values() for name in names)
MARKER = rf"(?i)^[\s#*<\[]*({_NAMES})\s*[*>\]]*\s*:[*]*\s*"


def _marker(text: Column) -> Column:
    """1, 2 or 3 for a marker of a role, 0 for none."""
    name = F.lower(F.regexp_extract(text, MARKER, 1))
    code = F.lit(0)
    for number, role in enumerate(ROLES, 1):
        code = F.when(name.isin(*MARKERS[role]), number).otherwise(code)
    return code


def observed(lines: DataFrame) -> DataFrame:
    """Add ``seen``, the observation of each line, and ``gap``, whether a blank line or the start comes before it."""
    text = F.coalesce("text", F.lit(""))
    length = F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(LENGTHS - 1))
    return lines.withColumn("seen", (_marker(text) * LENGTHS + length).cast("int")).withColumn(
        "gap", F.coalesce(F.col("after_blank"), F.lit(False)).cast("int")
    )


def fit_speakers(lines: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of first roles, role changes and observations, counted from lines with a known ``role``."""
    known = observed(lines.where(F.col("role").isin(*ROLES)))
    before = F.lag("role").over(Window.partitionBy("conv_id", F.expr(f"line div {CHUNK_LINES}")).orderBy("line"))
    opens = F.col("line") < CHUNK_LINES
    counts = known.select(before.alias("before"), "role", "gap", "seen", opens.alias("opens"))
    counts = counts.groupBy("before", "role", "gap", "seen", "opens").count().collect()
    first, change, seen = np.ones(3), np.ones((2, 3, 3)), np.full((3, 4 * LENGTHS), 0.1)
    for row in counts:
        role = ROLES.index(row.role)
        seen[role, row.seen] += row["count"]
        if row.before is None:
            # The first line of a later chunk does not begin a conversation.
            first[role] += row["count"] * row.opens
        else:
            change[row.gap, ROLES.index(row.before), role] += row["count"]
    return {
        "first": np.log(first / first.sum()),
        "change": np.log(change / change.sum(2, keepdims=True)),
        "seen": np.log(seen / seen.sum(1, keepdims=True)),
    }


def _aligned(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks side by side, the longest first: their order, lengths, and one row of observations and gaps per line number."""
    first = lists.offsets.to_numpy().astype(np.int64)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    size, first = size[order], first[:-1][order]
    lines = np.arange(size[0])[:, None]
    at = np.where(lines < size, first + lines, 0)
    seen, gap = (lists.values.field(name).to_numpy()[at] for name in ("seen", "gap"))
    return order, size, seen, gap


def best_between(model: dict, lists: pa.Array, opening: np.ndarray) -> np.ndarray:
    """For each chunk the best score from each role before it to each role at its end; an ``opening`` one has none before."""
    order, size, seen, gap = _aligned(lists)
    change, shown = model["change"], model["seen"].T
    best = np.where(np.eye(3, dtype=bool), 0.0, -np.inf) + np.zeros((len(size), 1, 1))
    for line, (s, g) in enumerate(zip(seen, gap)):
        n = np.count_nonzero(size > line)
        step = (best[:n, :, :, None] + change[g[:n], None]).max(2)
        if line == 0:
            step = np.where(opening[order][:, None, None], model["first"], step)
        best[:n] = step + shown[s[:n], None]
    return best[np.argsort(order)]


def viterbi(model: dict, lists: pa.Array, before: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """The likeliest roles of the lines of each chunk, given the role before it and that of its last line; -1 where not known."""
    order, size, seen, gap = _aligned(lists)
    change, shown = model["change"], model["seen"].T
    before, end = before[order], end[order]
    score = np.where((before < 0)[:, None], model["first"], change[gap[0], before]) + shown[seen[0]]
    back = np.zeros((len(seen), len(size), 3), np.int8)
    for line in range(1, len(seen)):
        n = np.count_nonzero(size > line)
        steps = score[:n, :, None] + change[gap[line, :n]]
        back[line, :n] = steps.argmax(1)
        score[:n] = steps.max(1) + shown[seen[line, :n]]
    role = np.where(end < 0, score.argmax(1), end)
    path = np.zeros((len(seen), len(size)), np.int8)
    for line in range(len(seen) - 1, -1, -1):
        n = np.count_nonzero(size > line)
        path[line, :n] = role[:n]
        role[:n] = back[line, np.arange(n), role[:n]]
    return [path[: size[i], i] for i in np.argsort(order)]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of chunks that are decoded together."""
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(at, TOGETHER)


def _borders(model: dict) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def borders(chunks: pd.DataFrame) -> pd.DataFrame:
        """The role before each chunk of a conversation and the role at its end."""
        chunks = chunks.sort_values("chunk")
        score, back = np.zeros(3), []
        for matrix in chunks["best"]:
            steps = score[:, None] + np.array(matrix).reshape(3, 3)
            back.append(steps.argmax(0))
            score = steps.max(0)
        ends = [int(score.argmax())]
        for step in back[::-1]:
            ends.append(int(step[ends[-1]]))
        ends = ends[::-1]
        return pd.DataFrame({"conv_id": chunks["conv_id"], "chunk": chunks["chunk"], "before": ends[:-1], "end": ends[1:]})

    return borders


def speakers(lines: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``speaker``, the likeliest role of each line.

    ``lines`` needs conv_id, line (a number that orders the lines), text and
    after_blank. Lines of equal number keep no set order; a null text counts as empty.
    """
    small = observed(lines).select("conv_id", "line", F.expr(f"line div {CHUNK_LINES}").alias("chunk"), "seen", "gap")
    rows = F.array_sort(F.collect_list(F.struct("line", "seen", "gap"))).alias("rows")
    chunks = stored(small.groupBy("conv_id", "chunk").agg(rows), "chunks")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            best = best_between(model, batch.column("rows"), batch.column("chunk").to_numpy() == 0)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(best.reshape(-1)), 9).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), flat], ["conv_id", "chunk", "best"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            lists = batch.column("rows")
            borders = (batch.column(c).fill_null(-1).to_numpy() for c in ("before", "end"))
            paths = viterbi(model, lists, *borders)
            conversation = np.repeat(batch.column("conv_id").to_numpy(), [len(p) for p in paths])
            spoken = pa.array(ROLES).take(pa.array(np.concatenate(paths)))
            yield pa.RecordBatch.from_arrays([pa.array(conversation), lists.flatten().field("line"), spoken], ["conv_id", "line", "speaker"])

    # Only conversations of several chunks need the roles at their borders.
    long = chunks.where("chunk > 0").select("conv_id").distinct()
    best = chunks.join(long, "conv_id", "left_semi").mapInArrow(reduce, "conv_id long, chunk long, best array<double>")
    borders = best.groupBy("conv_id").applyInPandas(_borders(model), "conv_id long, chunk long, before int, end int")
    # In a conversation's first chunk the model itself says how it begins.
    borders = borders.withColumn("before", F.when(F.col("chunk") > 0, F.col("before")))
    found = chunks.join(borders, ["conv_id", "chunk"], "left").mapInArrow(decode, "conv_id long, line long, speaker string")
    return lines.drop("speaker").join(found, ["conv_id", "line"])


def chat_turns(lines: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Transcripts as canonical turns: (conv_id, first_line, role, text, rendered).

    A turn is a run of lines of one speaker, without the marker of its first line and the blank lines after it. ``rendered``
    frames it as ``<|role|>``, the text and ``<|end|>``, each on lines of their own.
    """
    spoken = stored(speakers(lines, model).select("conv_id", "line", "text", "speaker"), "speakers")
    # Turn starts are found chunk by chunk; only each chunk's last speaker and last start are carried to the next.
    spoken = spoken.withColumn("chunk", F.expr(f"line div {CHUNK_LINES}"))
    inside = Window.partitionBy("conv_id", "chunk").orderBy("line")
    changed = spoken.withColumn("start", F.when(F.col("speaker") != F.lag("speaker").over(inside), F.col("line")))
    chunks = changed.groupBy("conv_id", "chunk").agg(
        F.min_by("speaker", "line").alias("opening"), F.max_by("speaker", "line").alias("closing"),
        F.min("line").alias("begin"), F.max("start").alias("latest"),
    )
    order = Window.partitionBy("conv_id").orderBy("chunk")
    opens = F.coalesce(F.col("opening") != F.lag("closing").over(order), F.lit(True))
    chunks = chunks.withColumn("own", F.when(opens, F.col("begin")))
    before = F.last(F.coalesce("latest", "own"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("conv_id", "chunk", F.coalesce("own", before).alias("carried"))
    first = F.last("start", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    marked = changed.withColumn("first", first).join(chunks, ["conv_id", "chunk"])
    marked = marked.withColumn("first_line", F.coalesce("first", "carried"))
    text = F.coalesce("text", F.lit(""))
    text = F.when(F.col("line") == F.col("first_line"), F.regexp_replace(text, MARKER, "")).otherwise(text)
    turns = marked.groupBy("conv_id", "first_line").agg(
        F.first("speaker").alias("role"), F.array_sort(F.collect_list(F.struct("line", text.alias("text")))).alias("lines")
    )
    turns = turns.select("conv_id", "first_line", "role", F.regexp_replace(F.array_join("lines.text", "\n"), r"\n\s*$", "").alias("text"))
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
