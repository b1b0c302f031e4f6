"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as digest

from ledgerflow.llm.common import read_table, share_code

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files: each match is encoded by itself.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same pattern for texts whose letters and digits are all ASCII or Latin; it is several times faster.
LATIN = r"A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_PRE_TOKEN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"
)
NOT_LATIN = re.compile(rf"[^\x00-\x1B\x20-\x7E{LATIN}]")
# A Python worker remembers so many encoded pre-tokens of up to so many characters, about 80 MB, then starts afresh.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 32
# Rows encoded at a time, so that the ids of few texts are held beside the texts.
ROWS = 200


class TokenTable:
    """A minimal perfect hash from token bytes to ids.

    Tokens are dealt to as many buckets as there are tokens.  A bucket with
    several tokens stores the first seed that sends them all to free slots; a
    bucket with one token stores its slot directly, as a negative number.
    """

    def __init__(self, ids: dict[bytes, int]):
        n = self.size = len(ids)
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for token in ids:
            buckets[digest(token) % n].append(token)
        self.seeds = [0] * n
        self.tokens: list[bytes | None] = [None] * n
        order = sorted((b for b in range(n) if buckets[b]), key=lambda b: -len(buckets[b]))
        free = iter(())
        for b in order:
            if len(buckets[b]) > 1:
                seed = 1
                while True:
                    slots = [digest(token, seed) % n for token in buckets[b]]
                    if len(set(slots)) == len(slots) and all(self.tokens[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[b] = seed
            else:
                slot = next(free, None)
                if slot is None:
                    free = iter([s for s in range(n) if self.tokens[s] is None])
                    slot = next(free)
                slots = [slot]
                self.seeds[b] = -slot - 1
            for slot, token in zip(slots, buckets[b]):
                self.tokens[slot] = token
        self.ids = [ids[token] for token in self.tokens]

    def get(self, token: bytes) -> int | None:
        """The id of ``token``, or None if it is not in the vocabulary."""
        seed = self.seeds[digest(token) % self.size]
        slot = -seed - 1 if seed < 0 else digest(token, seed) % self.size
        return self.ids[slot] if self.tokens[slot] == token else None


class ByteBpe:
    """Encodes and decodes with a rank file; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.table = TokenTable(ranks)
        self.name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the rank file's own library gives them."""
        pattern = PRE_TOKEN if NOT_LATIN.search(text) else LATIN_PRE_TOKEN
        encoded = process_state(self).encoded
        return np.frombuffer(b"".join(map(encoded.__getitem__, pattern.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(process_state(self).token_of.__getitem__, ids.tolist()))


def merge(token: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token outside the vocabulary: lowest rank first, leftmost on ties.

    Parts are linked by their start offsets.  ``pair[i]`` is the rank of joining
    the part at ``i`` with the next one; heap entries that differ are stale.
    """
    end = len(token)
    get = rank_of.get
    pair = [get(token[i : i + 2], -1) for i in range(end - 1)]
    pair.append(-1)
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    heapq.heapify(heap)
    following = list(range(1, end + 2))
    previous = list(range(-1, end))
    while heap:
        entry = heapq.heappop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry >> 32:
            continue
        middle = following[i]
        stop = following[i] = following[middle]
        previous[stop] = i
        pair[middle] = -1
        rank = pair[i] = get(token[i : following[stop]], -1) if stop < end else -1
        if rank >= 0:
            heapq.heappush(heap, rank << 32 | i)
        before = previous[i]
        if before >= 0:
            rank = pair[before] = get(token[before:stop], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | before)
    ids, i = [], 0
    while i < end:
        ids.append(rank_of[token[i : following[i]]])
        i = following[i]
    return ids


class PreTokens(dict):
    """Encoded pre-tokens: whole ones by the perfect hash, others by merging."""

    def __init__(self, table: TokenTable):
        self.table = table
        self.rank_of = dict(zip(table.tokens, table.ids))

    def __missing__(self, match: str) -> bytes:
        token = match.encode("utf-8", "surrogatepass")
        known = self.table.get(token)
        ids = merge(token, self.rank_of) if known is None else [known]
        encoded = array("I", ids).tobytes()
        if len(match) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = encoded
        return encoded


class ProcessState:
    """What one Python process derives from a vocabulary and remembers between tasks."""

    def __init__(self, bpe: ByteBpe):
        self.name = bpe.name
        self.token_of = dict(zip(bpe.table.ids, bpe.table.tokens))
        self.encoded = PreTokens(bpe.table)


_STATE: list[ProcessState] = []


def process_state(bpe: ByteBpe) -> ProcessState:
    """This process's state for ``bpe``; only the last vocabulary used is kept."""
    if not _STATE or _STATE[0].name != bpe.name:
        _STATE[:] = [ProcessState(bpe)]
    return _STATE[0]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """Token ids of several texts as one column."""
    ends = np.cumsum([0, *map(len, ids)])
    values = np.concatenate([*ids, np.zeros(0, "<u4")]).view("<i4")
    return pa.LargeListArray.from_arrays(ends, values).cast(pa.list_(pa.int32()))


def encode_texts(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id``, ``source`` and ``ids`` of every whole text; NULL and empty texts have no ids."""
    share_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = [bpe.encode(text.as_py() or "") for text in rows["text"]]
                yield pa.record_batch({"doc_id": rows["doc_id"], "source": rows["source"], "ids": id_lists(ids)})

    rows = docs.select("doc_id", "source", "text")
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(encode, f"doc_id {types['doc_id']}, source {types['source']}, ids array<int>")


def decode_texts(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id`` and ``bytes`` of every row of ``ids``; NULL gives no bytes."""
    share_code(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = [bpe.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in rows["ids"]]
                yield pa.record_batch({"doc_id": rows["doc_id"], "bytes": pa.array(texts, pa.binary())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, bytes binary")


def encode_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode and decode every text: the number of tokens, a digest of the ids (as little-endian
    unsigned 32-bit integers) and one of the decoded bytes."""
    share_code(docs.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"doc_id": batch["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in batch["text"]:
                ids = bpe.encode(text.as_py() or "")
                columns["n_tokens"].append(len(ids))
                columns["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                columns["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            if batch.num_rows:
                yield pa.record_batch(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def default_bpe(folder: str | None = None) -> ByteBpe:
    """The 50k vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return ByteBpe.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return encode_digests(read_table(spark, folder, "documents"), default_bpe())
