"""Chat formatting into prefix trees.

Conversations that begin with the same turns share them: they are packed as a tree whose turns are
written once, depth first. Every token has the position it would have in its own conversation, and
every turn lists the stretches of the pack that hold its ancestors, which is all that it may attend to
besides its own earlier tokens.

A template marks the turns with control strings. Control strings inside roles and texts are broken
up by a backslash, which can be taken out again without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from segmint.llm.pieces import model_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The only role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: A pack is closed at so many tokens or conversations; what it shares with the next is written again there.
PACK_TOKENS = 1 << 16
PACK_CONVERSATIONS = 1 << 12
#: Openings of control strings, also those of other common templates, with any backslashes already inside.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_BROKEN = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)

_STRETCH = "struct<start:int,end:int>"
_PACKS = f"""part int, pack int, ids array<int>, positions array<int>, learned array<boolean>,
    turns array<struct<start:int,end:int,attends:array<{_STRETCH}>>>, conversations array<struct<conv_id:long,turn:int>>"""


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _BROKEN.sub(r"\1\2\3", text)


@dataclass
class Pack:
    ids: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    learned: list[bool] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int, int]] = field(default_factory=list)  # open turns: content, number, next position

    def add(self, conversation: int | None, turns: list[tuple[str, str]], encode) -> None:
        """Hang a conversation into the tree; conversations come in the order of their turns."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.turns[self.path[-1][1]] if self.path else None
            position, start = self.path[-1][2] if self.path else 0, len(self.ids)
            for part, learned in ((f"{TURN}{escape(role)}{TEXT}", False), (escape(text), role == LEARNED_ROLE), (END, False)):
                new = encode(part)
                self.ids += new
                self.learned += [learned] * len(new)
            size = len(self.ids) - start
            self.positions += range(position, position + size)
            attends = [*above["attends"], {"start": above["start"], "end": above["end"]}] if above else []
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
            self.path.append(((role, text), len(self.turns), position + size))
            self.turns.append({"start": start, "end": start + size, "attends": attends})
        self.conversations.append({"conv_id": conversation, "turn": self.path[-1][1]})

    def full(self) -> bool:
        return len(self.ids) >= PACK_TOKENS or len(self.conversations) >= PACK_CONVERSATIONS


def pack_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Packs of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; one row each turn).

    A pack has ``ids``, ``positions`` and ``learned`` (the loss mask) for each token, ``turns`` with their
    stretch and the stretches they attend to, and ``conversations`` with their last turn. Null roles and
    texts count as empty, rows without ``conv_id`` form one conversation, and repeated or equal turn
    numbers are ordered by role and text. A conversation is one training example and is never split.
    """
    with open(tokenizer_file) as f:
        sent = turns.sparkSession.sparkContext.broadcast(f.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Hashes of the turns bring shared beginnings together; the id spreads equal conversations over tasks.
    ordered = (
        whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select(F.col("conv_id").cast("long"), "turns.role", "turns.text")
    )

    schema = to_arrow_schema(StructType.fromDDL(_PACKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(sent.value)
        library.encode_special_tokens = True  # their strings in a text are ordinary text
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
        part, number, now = TaskContext.get().partitionId(), 0, Pack()

        def closed() -> pa.RecordBatch:
            columns = ("ids", "positions", "learned", "turns", "conversations")
            return pa.RecordBatch.from_pylist([{"part": part, "pack": number, **{c: getattr(now, c) for c in columns}}], schema)

        for batch in batches:
            for conversation, roles, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                now.add(conversation, list(zip(roles, texts, strict=True)), encode)
                if now.full():
                    yield closed()
                    number, now = number + 1, Pack()
        if now.conversations:
            yield closed()

    return ordered.mapInArrow(pack, _PACKS)


def read_conversations(packs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every conversation as its last turn sees it in the pack: ``conv_id``, ``formatted`` (the whole
    text), ``turns`` (array of ``role`` and ``text``) and ``learned`` (the unescaped texts under the loss mask)."""
    kind = "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"
    schema = to_arrow_schema(StructType.fromDDL(kind))
    with open(tokenizer_file) as f:
        sent = packs.sparkSession.sparkContext.broadcast(f.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(sent.value)
        decode = lambda ids: library.decode(ids.tolist(), skip_special_tokens=False)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, learned = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "learned"))
                turns, rows = batch.column("turns")[row].as_py(), []
                for c in batch.column("conversations")[row].as_py():
                    last = turns[c["turn"]]
                    seen = np.concatenate([np.arange(s["start"], s["end"]) for s in [*last["attends"], last]])
                    edges = np.flatnonzero(np.diff(learned[seen], prepend=False, append=False))
                    formatted = decode(ids[seen])
                    rows.append(
                        {
                            "conv_id": c["conv_id"],
                            "formatted": formatted,
                            "turns": [{"role": unescape(a), "text": unescape(b)} for a, b in _TURN.findall(formatted)],
                            "learned": [unescape(decode(ids[seen[a:b]])) for a, b in zip(edges[::2], edges[1::2], strict=True)],
                        }
                    )
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.select("ids", "learned", "turns", "conversations").mapInArrow(read, kind)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack all conversations, read them back from the packs, and report turns, loss text and length of each."""
    tokenizer = model_path("byte_bpe_50k.json")
    read = read_conversations(pack_conversations(turns, tokenizer), tokenizer)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
