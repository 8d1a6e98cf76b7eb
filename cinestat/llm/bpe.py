"""Byte-level BPE encoding and decoding.

A text is cut at its special tokens, then into short words by the vocabulary's pattern, and each
word's bytes are merged pair by pair in the order of the vocabulary's merge list. A short word is a
row of its parts beside a row of the ranks of adjacent pairs: scan for the smallest rank, delete the
boundary between its parts, refresh the ranks on either side. All new words of a batch do this step
together as numpy rows. The scans are quadratic in a word's length, so words beyond ``SHORT_WORD``
bytes keep their pairs in a heap instead; both give the same parts.

Vocabularies are ``tokenizers`` JSON files of byte-level BPE models. The driver reads the file once
and broadcasts it (50,000 merges are about 3 MB), so executors need no access to it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cinestat.llm.expressions import text_or_empty
from cinestat.llm.word_hashes import text_chunks
from cinestat.sources import read_table

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space that does not lead a word.
INNER_SPACE = re.compile(r" (?:\s|\Z)")
SHORT_WORD = 64
# Encoded words a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 500_000
# Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20
NO_RANK = (1 << 31) - 1


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take characters from 256 up.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id as bytes, the merges, and ids of bytes and of special tokens.

    ``ranks`` maps ``first id * len(tokens) + second id`` to the place in the merge list, and
    ``merged`` holds the id that each merge makes.
    """

    tokens: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[int, int]
    merged: list[int]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the ``tokenizers`` JSON file at ``path``."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    byte_of, ids = byte_characters(), data["model"]["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
    tokens |= {i: text.encode() for text, i in special.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    return Vocabulary(
        tokens=tokens,
        byte_ids=[ids[c] for c, _ in sorted(byte_of.items(), key=lambda item: item[1])],
        ranks={ids[a] * len(tokens) + ids[b]: rank for rank, (a, b) in enumerate(merges)},
        merged=[ids[a + b] for a, b in merges],
        special=special,
    )


class PairRanks:
    """Ranks of many pairs of ids at once: a hash table that each lookup probes a few times."""

    def __init__(self, vocabulary: Vocabulary, bits: int = 20):
        self.width, self.shift = np.uint64(len(vocabulary.tokens)), np.uint64(64 - bits)
        keys = np.fromiter(vocabulary.ranks, np.uint64, len(vocabulary.ranks))
        self.keys = np.full((1 << bits) + len(keys), np.iinfo(np.uint64).max)
        self.ranks = np.full(len(self.keys), NO_RANK, np.int32)
        self.probes = 1
        for slot, key, rank in zip(self.slots(keys).tolist(), keys.tolist(), vocabulary.ranks.values()):
            first = slot
            while self.ranks[slot] != NO_RANK:
                slot += 1
            self.keys[slot], self.ranks[slot] = key, rank
            self.probes = max(self.probes, slot - first + 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; ``NO_RANK`` where they don't merge or an id is negative."""
        keys = first.astype(np.uint64) * self.width + second.astype(np.uint64)
        slots, found = self.slots(keys), np.full(keys.shape, NO_RANK, np.int32)
        for probe in range(self.probes):
            np.copyto(found, self.ranks[slots + probe], where=self.keys[slots + probe] == keys)
        found[(first < 0) | (second < 0)] = NO_RANK
        return found


def merge_short(words: list[bytes], vocabulary: Vocabulary, pair_ranks: PairRanks) -> list[bytes]:
    """Packed ids of ``words`` after all merges; the words' lengths should be alike."""
    width, merged = max(map(len, words)) + 1, np.array(vocabulary.merged, np.int32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    columns = np.arange(width)
    data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
    parts = np.where(columns < lengths[:, None], np.array(vocabulary.byte_ids, np.int32)[data], np.int32(-1))
    ranks = np.full(parts.shape, NO_RANK, np.int32)
    ranks[:, :-1] = pair_ranks.of(parts[:, :-1], parts[:, 1:])
    result, rows = parts.copy(), np.arange(len(words))
    while len(rows):
        at = ranks.argmin(axis=1)
        least = ranks[np.arange(len(rows)), at]
        if (over := least == NO_RANK).any():
            result[rows[over]] = parts[over]
            rows, parts, ranks, at, least = (x[~over] for x in (rows, parts, ranks, at, least))
        row = np.arange(len(rows))
        parts[row, at] = merged[least]
        # What lies behind the deleted boundary moves one place to the left; the last column is free.
        moved = np.minimum(columns + (columns > at[:, None]), width - 1)
        parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
        ranks[row, at] = pair_ranks.of(parts[row, at], parts[row, at + 1])
        row, at = row[at > 0], at[at > 0]
        ranks[row, at - 1] = pair_ranks.of(parts[row, at - 1], parts[row, at])
    packed, ends = result.astype("<u4").tobytes(), (result >= 0).sum(axis=1) * 4
    return [packed[start : start + end] for start, end in zip(range(0, len(packed), 4 * width), ends.tolist())]


def merge_long(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The same ids as ``merge_short``, with the pairs in a heap."""
    rank, width, end = vocabulary.ranks.get, len(vocabulary.tokens), len(word)
    parts = [vocabulary.byte_ids[b] for b in word]
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        """Put the pair that starts at ``i`` on the heap, if there is one and it can merge."""
        if i >= 0 and after[i] < end and (r := rank(parts[i] * width + parts[after[i]])) is not None:
            heapq.heappush(heap, (r, i, parts[i], parts[after[i]]))

    for i in range(end - 1):
        offer(i)
    while heap:
        r, i, first, second = heapq.heappop(heap)
        # A part that was merged since the offer has another id, or none.
        if parts[i] != first or after[i] == end or parts[after[i]] != second:
            continue
        gone = after[i]
        parts[i], parts[gone], after[i] = vocabulary.merged[r], -1, after[gone]
        if after[i] < end:
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [part for part in parts if part >= 0]


class Codec:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, vocabulary: Vocabulary, remembered_words: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered_words = vocabulary, remembered_words
        self.words = regex.compile(WORD_PATTERN)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.pair_ranks = PairRanks(vocabulary)
        self.remembered: dict[str, bytes] = {}
        self.remembered_runs: dict[str, bytes] = {}

    def learn(self, texts: list[str]) -> None:
        """Encode all new short words of ``texts`` together, for ``encode`` to find them."""
        for memory in (self.remembered, self.remembered_runs):
            if len(memory) >= self.remembered_words:
                memory.clear()
        new_runs = {run for text in texts for run in text.split(" ")} - self.remembered_runs.keys()
        runs = {run: self.words.findall(" " + run) for run in new_runs if len(run) < SHORT_WORD}
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in set(chain.from_iterable(runs.values())) - self.remembered.keys():
            if len(data := word.encode()) <= SHORT_WORD:
                by_length.setdefault(len(data) // 8, []).append((word, data))
        for group in by_length.values():
            names, data = zip(*group)
            self.remembered.update(zip(names, merge_short(data, self.vocabulary, self.pair_ranks)))
        for run, words in runs.items():
            self.remembered_runs[run] = b"".join(map(self.encode_word, words))

    def encode_word(self, word: str) -> bytes:
        if (known := self.remembered.get(word)) is not None:
            return known
        ids = merge_long(word.encode(), self.vocabulary)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_words(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return b"".join(map(self.encode_word, self.words.findall(text)))

    def encode_ordinary(self, text: str) -> bytes:
        """The same ids, by way of the runs between spaces, which are remembered whole.

        The pattern always cuts before a space that leads a word.
        """
        if INNER_SPACE.search(text):
            return self.encode_words(text)
        first, *runs = text.split(" ")
        known = self.remembered_runs.get
        return self.encode_words(first) + b"".join([known(run) or self.encode_words(" " + run) for run in runs])

    def encode(self, text: str) -> bytes:
        if not self.special:
            return self.encode_ordinary(text)
        packed, start = [], 0
        for found in self.special.finditer(text):
            packed += self.encode_ordinary(text[start : found.start()]), struct.pack("<I", self.vocabulary.special[found[0]])
            start = found.end()
        return b"".join([*packed, self.encode_ordinary(text[start:])])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = memoryview(packed).cast("I") if packed else ()
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(
    docs: DataFrame, tokenizer_file: str, keep_ids: bool = True, remembered_words: int = REMEMBERED_WORDS, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Encode every whole text of ``docs`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 digests ``ids_sha256`` (over ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (over the decoded text in UTF-8), and with
    ``keep_ids`` the ids themselves in that form (``ids``). NULL text counts as empty and has no
    tokens. Only ``doc_id`` and ``text`` are read; repeated rows stay repeated. Fewer ``remembered_words``
    and ``batch_bytes`` take less memory and more time; the result is the same.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    rows = docs.select("doc_id", text_or_empty(docs["text"]).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
    types = [id_type, "bigint", "string", "string", *["binary"] * keep_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value, remembered_words)

        def row(text: str) -> tuple:
            ids = codec.encode(text)
            decoded = codec.decode(ids).encode()
            digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
            return len(ids) // 4, *digests, *[ids] * keep_ids

        for batch in batches:
            for first, texts in text_chunks(batch.column(1), batch_bytes):
                texts = texts.to_pylist()
                codec.learn(texts)
                columns = [pa.array(column) for column in zip(*map(row, texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], names=names)

    return rows.mapInArrow(encode, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_file or default_tokenizer_file(), keep_ids=False)
