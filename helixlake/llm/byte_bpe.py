"""Byte-level BPE encoding and decoding by corpus-level merge replay.

The distinct words of a batch of texts form one small corpus. An inverted index
leads from each mergeable token pair to the positions where it stands; merges
are replayed in rank order over all words at once, and each merge touches only
the neighbours of the positions it changes. Texts are then put together from
their words' ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import documents, map_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_TEXT = 1 << 20
BLOCK = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes words with a rank table and remembers up to ``max_words`` of them.

    Words are spelled as UTF-8; a word that is itself a token is that one token.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_words: int = 300_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        single = self.single.tolist()
        self.merged = {
            (single[a], single[b]): rank for (a, b), rank in np.ndenumerate(self.byte_pairs.astype(object))
        }

    def replay(self, words: list[bytes]) -> Iterator[bytes]:
        """The packed token ids of each word, all merged together in rank order.

        ``-1`` stands between words and ``-2`` where a token was merged away. A
        merge may make a pair of a lower rank than its own; that pair then goes
        first, and the rest of the current rank's places wait.
        """
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        first = self.single[text]
        first[ends] = -1
        ranks = np.where((first[:-1] >= 0) & (first[1:] >= 0), self.byte_pairs[text[:-1], text[1:]], -1)
        order = np.argsort(ranks, kind="stable")
        values, counts = np.unique(ranks, return_counts=True)
        places_of = np.split(order, np.cumsum(counts)[:-1])
        spots = {r: places.tolist() for r, places in zip(values.tolist(), places_of, strict=True) if r >= 0}
        token = first.tolist()
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        merged, rank_of = self.merged, self._rank_of
        queue = list(spots)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            places = spots.pop(rank)
            places.sort()
            for done, at in enumerate(places, 1):
                left = token[at]
                if left < 0:
                    continue
                gone = after[at]
                if merged.get((left, token[gone]), rank) != rank or token[gone] < 0:
                    continue
                follower = after[gone]
                token[at], token[gone], after[at], before[follower] = rank, -2, follower, at
                earliest = rank
                other = token[follower]
                if other >= 0:
                    new = merged.get((rank, other))
                    if new is None:
                        new = rank_of(rank, other)
                    if new >= 0:
                        if new in spots:
                            spots[new].append(at)
                        else:
                            spots[new] = [at]
                            heappush(queue, new)
                        if new < earliest:
                            earliest = new
                start = before[at]
                other = token[start] if start >= 0 else -1
                if other >= 0:
                    new = merged.get((other, rank))
                    if new is None:
                        new = rank_of(other, rank)
                    if new >= 0:
                        if new in spots:
                            spots[new].append(start)
                        else:
                            spots[new] = [start]
                            heappush(queue, new)
                        if new < earliest:
                            earliest = new
                if earliest < rank and done < len(places):
                    if rank in spots:
                        spots[rank] += places[done:]
                    else:
                        spots[rank] = places[done:]
                        heappush(queue, rank)
                    break
        left_over = np.array(token)
        left_over = left_over[left_over != -2]
        stops = np.flatnonzero(left_over == -1)
        ids = left_over.astype("<u4").tobytes()
        start = 0
        for stop in stops.tolist():
            yield ids[4 * start : 4 * stop]
            start = stop + 1

    def _rank_of(self, left: int, right: int) -> int:
        """The rank of the token that two tokens make together, or -1."""
        rank = self.merged[left, right] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words not met before, as one corpus."""
        known = self.known
        new = [w for w in set(words) if w not in known]
        if len(known) + len(new) > self.max_words:
            known.clear()
            new = list(set(words))
        for start in range(0, len(new), BLOCK):
            part = new[start : start + BLOCK]
            spelled = [w.encode() for w in part]
            whole = [self.ranks.get(w) for w in spelled]
            rest = iter(self.replay([w for w, rank in zip(spelled, whole, strict=True) if rank is None]))
            for word, rank in zip(part, whole, strict=True):
                known[word] = next(rest) if rank is None else rank.to_bytes(4, "little")

    def words(self, text: str) -> Iterator[list[str]]:
        """The matches of the split pattern, in blocks of bounded size."""
        if len(text) <= LONG_TEXT:
            yield self.pattern.findall(text)
        else:
            matches = (m.group() for m in self.pattern.finditer(text))
            while block := list(islice(matches, BLOCK)):
                yield block

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts = []
        for words in self.words(text):
            self.learn(words)
            parts += map(self.known.__getitem__, words)
        return np.frombuffer(b"".join(parts), "<u4")

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; short texts share one replay."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= LONG_TEXT):
                size += len(texts[end])
                end += 1
            if end - start == 1:
                yield self.encode(texts[start])
            else:
                split = [self.pattern.findall(t) for t in texts[start:end]]
                self.learn({w for words in split for w in words})
                for words in split:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
            start = end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


_CODERS: dict[str, MergeReplay] = {}


def _worker_coder(version: str, ranks: Callable[[], dict[bytes, int]]) -> MergeReplay:
    """This worker process's coder for a rank table, so that its known words outlast a task."""
    if version not in _CODERS:
        _CODERS.clear()
        _CODERS[version] = MergeReplay(ranks())
    return _CODERS[version]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, the digest of the ids as little-endian 32-bit
    integers and the digest of the decoded bytes; ``with_ids`` adds the ids
    themselves as ``ids array<int>``. A null text counts as empty and has no
    tokens. Repeated rows are encoded alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    version = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def make():
        coder = _worker_coder(version, lambda: shared.value)

        def run(batch: pa.RecordBatch) -> dict:
            counts, digests, decoded, kept = [], [], [], []
            for ids in coder.encode_batch([t or "" for t in batch.column("text").to_pylist()]):
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
                if with_ids:
                    kept.append(ids.astype(np.int32))
            return {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(digests, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string()),
                "ids": pa.array(kept, pa.list_(pa.int32())) if with_ids else None,
            }

        return run

    schema = ENCODED + (", ids array<int>" if with_ids else "")
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, schema, at_once=1_000)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, as counts and digests, with the digest of their decoding."""
    return encode_documents(documents(spark, folder), read_ranks(tokenizer_file(RANKS_FILE)))


def encode_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents at hand as token ids."""
    return encode_documents(docs, read_ranks(tokenizer_file(RANKS_FILE)), with_ids=True)
