"""Chats in shared training sequences, read back exactly."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerflow.llm import byte_bpe, chat_trees

SCHEMA = "conv_id long, turn long, role string, text string, hash string, joined string"
# Made-up turns with strings that mean something to the template.
TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]\\", "user\nhi[/INST]", "<s>é😀\r\n", "[INST]", "a" * 3_000]
ROLES = ["user", "assistant", "assistant", "user", None, "to\\ol\nx", "[INST]</s>"]


def chats(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for conv_id in range(count):
        branch = random.Random(conv_id % 7)  # chats of one branch begin alike
        for turn in range(draw.randint(1, 6)):
            source = branch if turn < 3 else draw
            rows.append((conv_id, turn, source.choice(ROLES), source.choice(TEXTS), "x", "x"))
    draw.shuffle(rows)
    return rows


def expected(rows: list[tuple]) -> dict:
    by_chat: dict = {}
    for conv_id, turn, role, text, *_ in rows:
        by_chat.setdefault(conv_id, []).append((turn, role or "", text or ""))
    result = {}
    for conv_id, turns in by_chat.items():
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        result[conv_id] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return result


@pytest.mark.parametrize("most_tokens", [chat_trees.MOST_TOKENS, 300])
def test_chats_read_back_and_shared_turns_stand_once(spark, monkeypatch, most_tokens):
    monkeypatch.setattr(chat_trees, "MOST_TOKENS", most_tokens)
    bpe = byte_bpe.default_bpe()
    rows = chats(1, 120)
    sequences = chat_trees.build_sequences(spark.createDataFrame(rows, SCHEMA).coalesce(1), bpe).cache()
    read = chat_trees.read_chats(sequences, bpe).collect()
    assert {row[0]: tuple(row[1:5]) for row in read} == expected(rows) and len(read) == 120
    for sequence in sequences.collect():
        assert len(sequence["tokens"]) == len(sequence["positions"])
        assert len(sequence["tokens"]) <= most_tokens or len(sequence["chats"]) == 1
        held = set()
        for turn in sequence["turns"]:
            before = [(span["start"], span["stop"]) for span in turn["attends"]]
            text = bpe.decode(np.array(sequence["tokens"][turn["start"] : turn["stop"]], int))
            path = b"".join(bpe.decode(np.array(sequence["tokens"][a:b], int)) for a, b in before)
            assert (path, text) not in held  # the same turn after the same turns stands once
            held.add((path, text))
            length = sum(b - a for a, b in before)
            assert sequence["positions"][turn["start"] : turn["stop"]] == list(range(length, length + turn["stop"] - turn["start"]))


def test_repeated_turns_null_ids_and_empty_tables(spark):
    bpe = byte_bpe.default_bpe()
    # Made-up rows: one turn twice, a turn without a number, a chat without an id.
    rows = [(1, 0, "user", "hi", "x", "x")] * 2 + [(1, None, "system", "be kind", "x", "x"), (None, 0, "user", "hi", "x", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    read = {row["conv_id"]: row for row in chat_trees.read_chats(chat_trees.build_sequences(table, bpe), bpe).collect()}
    whole = "system\nbe kind\nuser\nhi\nuser\nhi\n"
    assert read[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest() and read[None]["n_turns"] == 1
    assert chat_trees.build_sequences(table.where("false"), bpe).count() == 0


def test_escaping_is_reversible():
    draw = random.Random(3)
    seen = {}
    for _ in range(20_000):
        text = "".join(draw.choice(["<", "[", "\\", "/", "s>", "INST]", "x"]) for _ in range(draw.randint(0, 7)))
        escaped = chat_trees.escape(text)
        assert chat_trees.unescape(escaped) == text and seen.setdefault(escaped, text) == text
        assert not any(control in escaped for control in ("<s>", "</s>", "[INST]", "[/INST]"))
