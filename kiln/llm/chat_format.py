"""Chat conversations as token sequences with a loss mask.

Each turn is written between control marks: ``[INST]text[/INST]`` for the user,
``<s>text</s>`` for the assistant, ``[SYS]text[/SYS]`` for the system and
``[ROLE]name[TEXT]text[/ROLE]`` for any other role. Marks are single reserved
ids above the vocabulary. Texts are encoded on their own, so a text can never
produce such an id. A mark's string inside a text gets a backslash after its
first sign, one more than it already has, which reading takes off again.

A null text or role counts as empty. Turns come in order of turn, role and
text; repeated rows are kept. Rows with a null conv_id form one conversation.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows
from kiln.llm.tokenizers import load_tokenizer

#: The reserved strings; their ids follow the vocabulary in this order.
MARKS = ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/ROLE]"]
AROUND = {"assistant": ("<s>", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]")}
ROLE_OF = {opening: role for role, (opening, _) in AROUND.items()}

INNER = "|".join(re.escape(mark[1:]) for mark in MARKS)
ESCAPABLE = re.compile(rf"([\[<])(\\*)({INNER})")
ESCAPED = re.compile(rf"([\[<])\\(\\*)({INNER})")

FORMATTED = ("conv_id bigint, n_turns bigint, formatted string, "
             "input_ids array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def segments(turns: list[dict]) -> list[str]:
    """Marks and escaped texts of a conversation; each segment at an even place is a mark."""
    parts: list[str] = []
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        if role in AROUND:
            opening, closing = AROUND[role]
            parts += [opening, text, closing, ""]
        else:
            parts += ["[ROLE]", escape(role), "[TEXT]", text, "[/ROLE]", ""]
    return parts


def format_conversations(conversations: DataFrame, tokenizer: str = "byte_bpe_50k.json",
                         folder: str | None = None) -> DataFrame:
    """One row per conversation: its formatted text, token ids and loss mask.

    The mask is true on the tokens of assistant texts and on nothing else.
    """
    def assemble(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load_tokenizer(tokenizer, folder, plain_specials=True)
        first_mark = encoder.get_vocab_size()
        reserved = {mark: first_mark + i for i, mark in enumerate(MARKS)}
        parts = [segments(turns) for turns in batch.column("turns").to_pylist()]
        encoded = iter(encoder.encode_batch_fast([text for part in parts for text in part[1::2]],
                                                 add_special_tokens=False))
        ids, masks = [], []
        for part in parts:
            spliced = [[reserved[part[i]]] if i % 2 == 0 else next(encoded).ids for i in range(len(part))]
            flat = np.array([i for run in spliced for i in run], np.int32)
            opened = np.cumsum(flat == reserved["<s>"])
            closed = np.cumsum(flat == reserved["</s>"])
            ids.append(flat)
            masks.append((opened > closed) & (flat != reserved["<s>"]))
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("n_turns"), pa.array(["".join(part) for part in parts], pa.string()),
             pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
            names=["conv_id", "n_turns", "formatted", "input_ids", "loss_mask"])

    turns = (conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .withColumn("n_turns", F.size("turns").cast("bigint")))
    return map_rows(turns, assemble, FORMATTED)


def read_back(formatted: DataFrame, tokenizer: str = "byte_bpe_50k.json",
              folder: str | None = None) -> DataFrame:
    """Turns and loss texts recovered from the token ids and the mask alone.

    Adds nothing that the ids do not hold: ``turns`` are structs of role and
    text, ``loss_text`` joins what stands under the mask.
    """
    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoder = load_tokenizer(tokenizer, folder, plain_specials=True)
        first_mark = decoder.get_vocab_size()
        runs, shapes = [], []
        for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask"), strict=True):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            at = np.flatnonzero(ids >= first_mark)
            ends = np.append(at[1:], len(ids))
            texts = [ids[a + 1:b] for a, b in zip(at, ends, strict=True)]
            under = [bool(b > a + 1 and mask[a + 1:b].all()) for a, b in zip(at, ends, strict=True)]
            runs += texts
            shapes.append(([MARKS[i - first_mark] for i in ids[at]], under))
        decoded = map(unescape, decoder.decode_batch(runs, skip_special_tokens=False))
        turns, losses = [], []
        for marks, under in shapes:
            found, loss, role = [], [], ""
            for mark, is_loss in zip(marks, under, strict=True):
                text = next(decoded)
                loss += [text] * is_loss
                if mark == "[ROLE]":
                    role = text
                elif mark == "[TEXT]" or mark in ROLE_OF:
                    found.append({"role": ROLE_OF.get(mark, role), "text": text})
            turns.append(found)
            losses.append("".join(loss))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, kind), pa.array(losses, pa.string()),
             batch.column("formatted")], names=["conv_id", "turns", "loss_text", "formatted"])

    return map_rows(formatted.select("conv_id", "input_ids", "loss_mask", "formatted"), parse,
                    "conv_id bigint, turns array<struct<role:string,text:string>>, "
                    "loss_text string, formatted string")


def digests(recovered: DataFrame) -> DataFrame:
    """Sizes and hashes by which a formatted conversation can be compared with its source."""
    def hashed(text: Column) -> Column:
        return F.sha2(text, 256)

    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return recovered.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), hashed(turns).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), hashed(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return their digests."""
    return digests(read_back(format_conversations(conversations)))
