"""Conversations as training text, with typed content and a loss mask.

A message is a list of parts: text, image, audio or document. A visitor turns them into one
text in which every attachment is a placeholder at its place, and records which attachment
that is and how many tokens it will take. Strings that steer a model are escaped where they
occur inside texts, so only the template itself writes them, and texts can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,units:int>"
FORMATTED = (
    "struct<text:string,loss:array<struct<start:int,stop:int>>,"
    "attachments:array<struct<turn:int,type:string,uri:string,at:int,tokens:int>>>"
)
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}

#: Strings that steer common chat models, and those of the template.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
TURN, HEAD_END, TURN_END = "<|turn ", "|>", "<|end|>\n"


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, also of escaped ones."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


@dataclass
class Flattener:
    """Visits the parts of a conversation in order and writes them down as one text."""

    written: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit_turn(self, turn: int, role: str, parts: list[dict]) -> None:
        self.write(TURN + escape(role) + HEAD_END)
        for part in parts:
            visit = self.visit_attachment if part["type"] in UNIT_TOKENS else self.visit_text
            visit(turn, role, part)
        self.write(TURN_END)

    def visit_text(self, turn: int, role: str, part: dict) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if role == "assistant" and self.length > start:
            self.loss.append({"start": start, "stop": self.length})

    def visit_attachment(self, turn: int, role: str, part: dict) -> None:
        tokens = UNIT_TOKENS[part["type"]] * max(1, part["units"] or 1)
        self.attachments.append(
            {"turn": turn, "type": part["type"], "uri": part["uri"], "at": self.length, "tokens": tokens}
        )
        self.write(f"<|{part['type']} {len(self.attachments) - 1}|>")

    def result(self) -> dict:
        return {"text": "".join(self.written), "loss": self.loss, "attachments": self.attachments}


def format_messages(messages: Column) -> Column:
    """Format an ``array<struct<role:string,parts:array<PART>>>`` column; see ``FORMATTED`` for the result.

    ``loss`` marks the assistant's texts. NULL roles and texts are empty; a part of an unknown or
    NULL type counts as text.
    """

    @F.arrow_udf(FORMATTED)
    def formatted(conversations: pa.Array) -> pa.Array:
        out = []
        for messages in conversations:
            flat = Flattener()
            for turn, message in enumerate(messages.as_py() or []):
                flat.visit_turn(turn, message["role"] or "", message["parts"] or [])
            out.append(flat.result())
        return pa.array(out, type=schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    attachment = pa.struct(
        [("turn", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("tokens", pa.int32())]
    )
    schema = pa.struct([("text", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment))])
    return formatted(messages)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation; attachments show as their placeholders."""
    turns = [turn.removeprefix(TURN).partition(HEAD_END) for turn in text.split(TURN_END)[:-1]]
    return [(unescape(role), unescape(said)) for role, _, said in turns]


def read_back(formatted: Column) -> Column:
    """``turns`` (role and text) and ``loss`` (the text under the loss mask), both unescaped."""

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,loss:string>")
    def read(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            text, loss = row["text"].as_py(), row["loss"].as_py()
            turns = [{"role": role, "text": said} for role, said in read_turns(text)]
            out.append({"turns": turns, "loss": "".join(unescape(text[x["start"] : x["stop"]]) for x in loss)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(out, type=pa.struct([("turns", pa.list_(turn)), ("loss", pa.string())]))

    return read(formatted)


def text_messages(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``messages``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn, NULL first; rows of the same turn by role and text.
    """
    said = F.struct("turn", "role", "text")
    part = lambda x: F.struct(F.lit("text").alias("type"), x["text"].alias("text"), F.lit(None).cast("string").alias("uri"),
                              F.lit(None).cast("int").alias("units"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    message = lambda x: F.struct(x["role"].alias("role"), F.array(part(x)).alias("parts"))
    return ordered.select("conv_id", F.transform("said", message).alias("messages"))


def round_trip(rows: DataFrame) -> DataFrame:
    """Format conversations of text rows, read them back, and return sizes and digests of what is read."""
    formatted = text_messages(rows).select("conv_id", format_messages(F.col("messages")).alias("formatted"))
    back = formatted.withColumn("back", read_back(F.col("formatted")))
    lines = F.transform("back.turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("back.loss").cast("long").alias("loss_chars"),
        F.sha2("back.loss", 256).alias("loss_sha256"),
        F.length("formatted.text").cast("long").alias("formatted_chars"),
    )
