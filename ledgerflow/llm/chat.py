"""Format conversations of typed content parts for training, and read them back.

A message is a list of parts.  A visitor turns each part into text: texts are
escaped, images, audio and documents become placeholders, and every
attachment is recorded with the number of tokens that its placeholder stands
for.  The template marks each turn, and no text can imitate its marks: control
strings inside texts are escaped, and reading back restores them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
START, CONTENT, END = "<|start|>", "<|content|>", "<|end|>"
# Marks of this template and control strings of other common ones.  A backslash after the
# first character disarms them; one more is added where some are there already.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_ESCAPE, _UNESCAPE = rf"([<\[]\\*){_CONTROL}", rf"([<\[]\\*)\\{_CONTROL}"
_TURN = r"(?s)^<\|start\|>(.*?)<\|content\|>(.*)<\|end\|>$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1")


class PartVisitor:
    """How each kind of part appears in the formatted text, and how many tokens it stands for.

    Subclass it to change a kind; each method returns (text, tokens).
    """

    patch = 28  # pixels on each side of an image token
    tokens_per_second = 12.5
    tokens_per_page = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        sides = [F.ceil(F.coalesce(part[s], F.lit(0)) / self.patch) for s in ("width", "height")]
        return F.lit("<|image|>"), F.greatest(sides[0] * sides[1], F.lit(1))

    def audio(self, part: Column) -> tuple[Column, Column]:
        tokens = F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.tokens_per_second)
        return F.lit("<|audio|>"), F.greatest(tokens, F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """Struct (text, kind, uri, tokens) of one part; unknown kinds count as text."""
        def as_struct(kind: str, seen: tuple[Column, Column]) -> Column:
            return F.struct(seen[0].alias("text"), F.lit(kind).alias("kind"), part["uri"].alias("uri"),
                            seen[1].cast("long").alias("tokens"))
        return (F.when(part["kind"] == "image", as_struct("image", self.image(part)))
                .when(part["kind"] == "audio", as_struct("audio", self.audio(part)))
                .when(part["kind"] == "document", as_struct("document", self.document(part)))
                .otherwise(as_struct("text", self.text(part))))


def format_turns(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """``conv_id, turn, formatted, attachments, attachment_tokens``: one row for each message.

    ``messages`` has ``conv_id, turn, role, parts`` (an array of ``PART``).  A
    conversation's formatted text is that of its turns in order.  Each
    attachment has its kind, uri, tokens and position among the turn's
    placeholders (from 0).  Null parts, texts and roles are empty.
    """
    visitor = visitor or PartVisitor()
    seen = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit)
    attached = F.filter("seen", lambda p: p["kind"] != "text")
    return (messages.withColumn("seen", seen).select(
        "conv_id", "turn",
        F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(CONTENT),
                 F.array_join(F.transform("seen", lambda p: p["text"]), ""), F.lit(END)).alias("formatted"),
        F.transform(attached, lambda p, i: F.struct(i.alias("position"), p["kind"].alias("kind"), p["uri"].alias("uri"),
                                                    p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("attachment_tokens")))


def read_turns(formatted: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Read ``role``, ``text`` and the loss mask back from formatted turns.

    The model learns the characters from ``loss_start`` (from 0) up to
    ``loss_end`` of a formatted turn: what a trained role says.
    """
    role, body = F.regexp_extract("formatted", _TURN, 1), F.regexp_extract("formatted", _TURN, 2)
    start = F.when(unescape(role).isin(*trained_roles), F.length(role) + len(START + CONTENT))
    return formatted.withColumns({
        "role": unescape(role), "text": unescape(body), "loss_start": start, "loss_end": start + F.length(body)})


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, state, rows = None, None, []

    def closed() -> tuple:
        return current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]

    for frame in frames:
        for conv, role, text, masked, length, tokens in frame.itertuples(index=False, name=None):
            conv = None if pd.isna(conv) else int(conv)
            if current != (conv,):
                if current:
                    rows.append(closed())
                current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            state[2] += len(masked)
            state[3].update(masked.encode("utf-8", "replace"))
            state[4] += length
            state[5] += tokens
        yield _digests(rows)
        rows = []
    if current:
        yield _digests([closed()])


def _digests(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                        "formatted_chars", "attachment_tokens"])
    return frame.astype({"conv_id": "Int64"})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, to compare formatted text with its source.

    Everything is read back from ``formatted``: turns, a hash of role and text
    turn by turn, and length and hash of the text under the loss mask.  Turns
    pass through the hashes in order, so a conversation of any length needs
    little memory.  Turns of equal number follow their formatted text; null
    conv_ids form one conversation.
    """
    unmasked = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    turns = (read_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
             .select("conv_id", "role", "text", F.coalesce(unescape(unmasked), F.lit("")).alias("masked"),
                     F.length("formatted").alias("length"), "attachment_tokens"))
    return turns.mapInPandas(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, attachment_tokens long")
