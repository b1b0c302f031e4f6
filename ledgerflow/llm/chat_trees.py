"""Training sequences of chats, in which chats that begin alike share their first turns.

The chats of a sequence form prefix trees.  Every turn stands once, after the
turn it follows and before its siblings; position ids continue those of its
ancestors, and attention intervals name the tokens it may see.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm import bit_filter
from ledgerflow.llm.byte_bpe import ByteBpe
from ledgerflow.llm.common import share_code

ANSWERS = "assistant"
# ``[INST]role`` line end ``text[/INST]`` is a turn, and ``text</s>`` an answer of the assistant.
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
# A backslash after the bracket keeps these strings in texts, and escaped ones, apart from the template.
CONTROL = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
ESCAPED = re.compile(r"<\\(?=\\*/?s>)|\[\\(?=\\*/?INST\])")
TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
# A sequence is closed before it passes this many tokens or chats; one longer chat has a sequence of its own.
MOST_TOKENS, MOST_CHATS = 32_768, 1_000

SPAN = "start int, stop int"
SEQUENCE = (
    f"tokens array<int>, positions array<int>, turns array<struct<{SPAN}, attends array<struct<{SPAN}>>, loss struct<{SPAN}>>>, "
    "chats array<struct<conv_id {id}, last_turn int>>"
)
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return CONTROL.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda match: match[0][0], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what stands after it."""
    if role == ANSWERS:
        return "", escape(text), END
    # A role is one line: its own line ends and backslashes are written as \\n and \\\\.
    line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{escape(line)}\n", escape(text), CLOSE


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted chat."""
    turns = []
    for match in TURN.finditer(formatted):
        if match[3] is not None:
            turns.append((ANSWERS, unescape(match[3])))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(match[1]))
            turns.append((role, unescape(match[2])))
    return turns


class Sequence:
    """One training sequence while chats are added to it."""

    def __init__(self):
        self.tokens: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.size = 0
        self.turns: list[dict] = []
        self.chats: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last chat's turns and their places

    def shared(self, chat: list[tuple[str, str]]) -> int:
        """How many first turns of ``chat`` the last chat has too."""
        count = 0
        for turn, (other, _) in zip(chat, self.path):
            if turn != other:
                break
            count += 1
        return count

    def add(self, conv_id, chat: list[tuple[str, str]], encoded: list[list[np.ndarray]]) -> None:
        """Add a chat; ``encoded`` holds the three parts of its turns that are not there yet."""
        del self.path[len(chat) - len(encoded) :]
        for turn, parts in zip(chat[len(self.path) :], encoded):
            attends, position = [], 0
            if self.path:
                before = self.turns[self.path[-1][1]]
                attends = [*before["attends"], {"start": before["start"], "stop": before["stop"]}]
                if len(attends) > 1 and attends[-2]["stop"] == before["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "stop": before["stop"]}]
                position = sum(span["stop"] - span["start"] for span in attends)
            ends = np.cumsum([self.size, *map(len, parts)]).tolist()
            loss = {"start": ends[1], "stop": ends[2]} if turn[0] == ANSWERS else None
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": self.size, "stop": ends[-1], "attends": attends, "loss": loss})
            self.tokens += parts
            self.positions.append(np.arange(position, position + ends[-1] - self.size, dtype=np.int32))
            self.size = ends[-1]
        self.chats.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> dict:
        tokens = np.concatenate(self.tokens).astype(np.int32)
        return {"tokens": tokens, "positions": np.concatenate(self.positions), "turns": self.turns, "chats": self.chats}


def turn_hash(role: Column, text: Column) -> Column:
    return F.xxhash64(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))


def whole_chats(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order and ``path``, the hashes of the turns.

    ``alone`` marks chats whose first turn no other chat has; a few of them may lack the mark.
    """
    rows = rows.select("conv_id", "turn", "role", "text", turn_hash(F.col("role"), F.col("text")).alias("hash"))
    first = rows.groupBy("conv_id").agg(F.min(F.struct("turn", "hash"))["hash"].alias("hash"))
    common = bit_filter.mark(first.groupBy("hash").count().where("count > 1").select("hash"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "hash", "role", "text"))).alias("turns"))
    chats = chats.select("conv_id", "turns", F.col("turns.hash").alias("path"))
    return bit_filter.with_mark(chats, F.col("path")[0], common, "joined")


def build_sequences(conversations: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Training sequences of all chats in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, NULL first; rows with the same number stay in an order
    that depends on their content.  NULL roles and texts count as empty.
    Returns per sequence the ``tokens``, their ``positions``, the ``turns`` with
    the intervals each ``attends`` besides itself and the answer text that
    counts for the ``loss``, and the ``chats`` with their last turn.  Chats
    that begin alike stand in the same sequences, except where one would
    become too long; the next then begins with all turns of its first chat.
    """
    share_code(conversations.sparkSession)
    chats = whole_chats(conversations)
    # Only chats that may share turns are sorted next to each other; the id deals out equal ones.
    alike = chats.where("joined").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = chats.where("NOT joined").union(alike).select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    schema = SEQUENCE.format(id=conversations.schema["conv_id"].dataType.simpleString())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = Sequence()
        for batch in batches:
            for conv_id, roles, texts in zip(*(batch[name] for name in ("conv_id", "roles", "texts"))):
                chat = [(role or "", text or "") for role, text in zip(roles.as_py(), texts.as_py())]
                shared = sequence.shared(chat)
                encoded = encode_turns(chat[shared:], bpe)
                size = sequence.size + sum(len(part) for parts in encoded for part in parts)
                if sequence.chats and (size > MOST_TOKENS or len(sequence.chats) >= MOST_CHATS):
                    yield pa.RecordBatch.from_pylist([sequence.row()], arrow_schema)
                    sequence = Sequence()
                    encoded = encode_turns(chat[:shared], bpe) + encoded
                sequence.add(conv_id.as_py(), chat, encoded)
        if sequence.chats:
            yield pa.RecordBatch.from_pylist([sequence.row()], arrow_schema)

    return rows.mapInArrow(pack, schema)


def encode_turns(turns: list[tuple[str, str]], bpe: ByteBpe) -> list[list[np.ndarray]]:
    return [[bpe.encode(part) for part in format_turn(*turn)] for turn in turns]


def read_chats(sequences: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Every chat read back from its sequence: digests of its turns and of the text that counts for the loss."""
    share_code(sequences.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence in range(batch.num_rows):
                turns = batch["turns"][sequence].as_py()
                tokens = batch["tokens"][sequence].values.to_numpy()
                chats = batch["chats"][sequence].as_py()
                at = {turn["start"]: place for place, turn in enumerate(turns)}
                texts = [bpe.decode(tokens[turn["start"] : turn["stop"]]) for turn in turns]
                losses = [turn["loss"] and unescape(bpe.decode(tokens[turn["loss"]["start"] : turn["loss"]["stop"]]).decode())
                          for turn in turns]
                rows = []
                for chat in chats:
                    last = turns[chat["last_turn"]]
                    seen = []
                    for span in [*last["attends"], last]:
                        start = span["start"]
                        while start < span["stop"]:
                            seen.append(at[start])
                            start = turns[at[start]]["stop"]
                    formatted = b"".join(texts[place] for place in seen).decode()
                    read_back = read_turns(formatted)
                    loss = "".join(losses[place] for place in seen if losses[place] is not None)
                    whole = "".join(f"{role}\n{text}\n" for role, text in read_back)
                    rows.append((chat["conv_id"], len(read_back), sha256(whole), len(loss), sha256(loss), len(formatted)))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)

    schema = f"conv_id {sequences.schema['chats'].dataType.elementType['conv_id'].dataType.simpleString()}, {DIGESTS}"
    names = [part.split()[0] for part in schema.split(", ")]
    return sequences.mapInArrow(read, schema)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
