r"""Conversations as training texts that fit a token budget.

Running sums of turn tokens decide which turns share a window.  Every window starts with the
conversation's system turn and repeats a few earlier turns; only assistant texts that are new in a
window count towards the loss.  A turn is ``<turn>role``, a line feed, its text, ``</turn>`` and a
line feed.  In roles and texts a backslash is doubled and one is put inside ``<turn`` and ``</turn``,
so that no text can open or close a turn, and :func:`unescape` gives back the original.

A long conversation is cut into segments of many windows that are formatted independently.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from clinlake.llm.tasks import map_arrow
from clinlake.llm.tokens import word_encoder, word_tokenizer_path
from clinlake.session import materialize

BUDGET = 4096
HISTORY = 1024
MARKUP_TOKENS = 8  # allowed for a turn's role and marks
SEGMENT_WINDOWS = 64
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.S)
_WINDOWS = ("conv_id long, segment long, window long, text string, new_from long, "
            "loss array<struct<start: long, end: long>>, n_tokens long")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn", "<\\turn").replace("</turn", "<\\/turn")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from batch.slice(start, 500).to_pylist()


def _with_tokens(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(definition)
    for batch in batches:
        tokens = [len(encoder.encode(text)) // 4 + MARKUP_TOKENS for text in batch.column("text").to_pylist()]
        yield batch.append_column("tokens", pa.array(tokens, pa.int64()))


def _segmented(turns: DataFrame, length: int, history: int) -> DataFrame:
    """Cut conversations where the running sum of tokens passes multiples of ``length``.

    A conversation's system turn goes to each segment, and its last turns to the next one as well.
    The sums are taken over blocks of turns first, so no task needs a whole conversation.
    """
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / 256))
    order = [F.col("turn"), F.col("role"), F.col("text")]
    inside = W.Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(W.Window.unboundedPreceding, 0)
    turns = turns.withColumns({"sum": F.sum("tokens").over(inside), "number": F.count("*").over(inside)})
    blocks, conversation = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("t"), F.count("*").alias("n")), W.Window.partitionBy("conv_id")
    so_far = conversation.orderBy("block")
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), (F.sum("t").over(so_far) - F.col("t")).alias("t0"),
                           (F.sum("n").over(so_far) - F.col("n")).alias("n0"), F.sum("t").over(conversation).alias("total"))
    end, here = F.col("t0") + F.col("sum"), F.col("segment")
    turns = (turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
             .withColumns({"end": end, "number": F.col("n0") + F.col("number"),
                           "segment": F.floor((end - F.col("tokens")) / length)}))
    system = (F.col("number") == 1) & (F.col("role") == "system")
    last = F.when(system, F.floor(F.col("total") / length)).when(F.col("end") > (here + 1) * length - history, here + 1).otherwise(here)
    return (turns.withColumn("to", F.explode(F.sequence(here, last)))
            .select("conv_id", F.col("to").alias("segment"), "number", "role", "text", "tokens",
                    (F.col("to") == here).alias("new"), system.alias("system")))


def _format(batches: Iterator[pa.RecordBatch], budget: int, history: int) -> Iterator[pa.RecordBatch]:
    for (conv, segment), group in groupby(_rows(batches), lambda r: (r["conv_id"], r["segment"])):
        turns, windows = list(group), []
        texts = [f"<turn>{escape(t['role']).replace(chr(10), chr(92) + 'n')}\n" for t in turns]
        bodies = [escape(t["text"]) for t in turns]
        sums = np.concatenate([[0], np.cumsum([t["tokens"] for t in turns])])
        retained = int(turns[0]["system"])
        fresh = [t["new"] for t in turns]
        at = fresh.index(True) if True in fresh else len(turns)
        while at < len(turns):
            kept = range(retained if at else 0)  # the system turn, unless it is new here
            base = sums[len(kept)]
            back = max(len(kept), int(np.searchsorted(sums, sums[at] - history)))
            end = int(np.searchsorted(sums, sums[back] + budget - base, "right")) - 1
            if end <= at:  # no room for repeated turns; a turn longer than the budget stands alone
                back, end = at, max(at + 1, int(np.searchsorted(sums, sums[at] + budget - base, "right")) - 1)
            text, loss, new_from = [], [], 0
            length = 0
            for k in [*kept, *range(back, end)]:
                if k == at:
                    new_from = length
                if k >= at and turns[k]["role"] == "assistant":
                    loss.append({"start": length + len(texts[k]), "end": length + len(texts[k]) + len(bodies[k])})
                text += [texts[k], bodies[k], "</turn>\n"]
                length += len(texts[k]) + len(bodies[k]) + 8
            windows.append({"conv_id": conv, "segment": segment, "window": len(windows), "text": "".join(text), "new_from": new_from,
                            "loss": loss, "n_tokens": int(base + sums[end] - sums[back])})
            at = end
        if windows:
            yield pa.RecordBatch.from_pylist(windows, pa.schema([
                ("conv_id", pa.int64()), ("segment", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("new_from", pa.int64()),
                ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("n_tokens", pa.int64())]))


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         tokenizer_path: str | None = None) -> DataFrame:
    """Format rows (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Returns (conv_id, segment, window, text, new_from, loss, n_tokens).  Turns up to character
    ``new_from`` repeat earlier ones; ``loss`` has the spans of the new assistant texts.  Turns are
    ordered by number, then role and text; repeated rows are turns of their own.  Null roles and
    texts count as empty, a null conversation id as one conversation.  A turn that is longer than
    the budget gets a longer window rather than being cut.
    """
    with open(tokenizer_path or word_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    counted = materialize(map_arrow(turns, _with_tokens, "conv_id long, turn long, role string, text string, tokens long",
                                    definition=definition), "turns")
    keys = ["conv_id", "segment"]
    rows = _segmented(counted, SEGMENT_WINDOWS * budget, history).repartition(*keys).sortWithinPartitions(*keys, "number")
    return map_arrow(rows, _format, _WINDOWS, budget=budget, history=history)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv, windows in groupby(_rows(batches), lambda r: r["conv_id"]):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        count = learned = length = 0
        for window in windows:
            text = window["text"]
            length += len(text)
            for role, body in _TURN.findall(text, window["new_from"]):
                turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                count += 1
            for span in window["loss"]:
                body = unescape(text[span["start"]:span["end"]])
                loss.update(body.encode())
                learned += len(body)
        yield pa.RecordBatch.from_pylist([{
            "conv_id": conv, "n_turns": count, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
            "loss_sha256": loss.hexdigest(), "formatted_chars": length}])


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all text under the loss, taken from the windows."""
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return map_arrow(ordered, _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
