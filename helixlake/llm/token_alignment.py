"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Texts are shuffled whole, so equal ones meet, and each distinct text is encoded and
aligned once; its token pairs then count for all its copies. Texts travel in blocks.
A block names each of its token pairs once, so asking for the corpus-wide counts costs
a row per block and pair and not one per token. Measures go back to the documents by
the digest of their text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents
from helixlake.llm.byte_bpe import SPLIT_PATTERN, tokenizer_file

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
#: A run of white space that is too long for the fast encoder's pattern matcher.
LONG_BLANK = re.compile(r"\s{10000}")
PAIR = 1 << 32


class ByteLevel:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library. Special tokens are plain text."""

    def __init__(self, model: bytes):
        content = json.loads(model)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._fast = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._any = tokenizers.Tokenizer.from_str(model.decode())
        self._any.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self._any.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class Pieces:
    """A sentencepiece model. It puts a space before the text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(len(self._model))]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.encode = self._model.encode


class Aligner:
    """Aligns the tokens of a block of texts by their byte offsets."""

    def __init__(self, first: bytes, second: bytes):
        self.coders = [ByteLevel(first), Pieces(second)]
        self.lengths = [np.array([len(t) for t in c.tokens]) for c in self.coders]
        # The spelling of each token with the mark that follows it, inside a group and at its end.
        marks = [(",", "|"), (",", ";")]
        self.spelled = [f"{i}{mark}" for c, ends in zip(self.coders, marks, strict=True) for i in range(len(c.tokens)) for mark in ends]
        self.second_from = 2 * len(self.coders[0].tokens)

    def _encoded(self, text: str) -> list[list[int]]:
        """The ids of both tokenizers, none if either does not give the text's bytes back."""
        if text:
            spaced = " " + text
            ids = [self.coders[0].encode(spaced), self.coders[1].encode(text)]
            want = spaced.encode()
            if all(b"".join(map(c.tokens.__getitem__, i)) == want for c, i in zip(self.coders, ids, strict=True)):
                return ids
        return [[], []]

    def align(self, texts: list[str], copies: np.ndarray) -> dict[str, np.ndarray | list]:
        """Measures of each text, the block's distinct token pairs, and how often each text links which of them.

        Where two tokens end at one byte, a group ends. Every stretch between the ends
        of any tokens belongs to one token of each side, and no two to the same two.
        """
        count = len(texts)
        encoded = [self._encoded(t) for t in texts]
        ids = [np.concatenate([np.zeros(0, np.int64), *(np.array(e[side], np.int64) for e in encoded)]) for side in (0, 1)]
        n = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids, strict=True)]
        owner = np.repeat(np.arange(count), n[0])
        text_ends = np.cumsum(np.bincount(owner, self.lengths[0][ids[0]], count).astype(np.int64))

        cuts = np.sort(np.concatenate(ends), kind="stable")  # merges two sorted runs
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        at = [np.searchsorted(e, cuts) for e in ends]
        text = np.searchsorted(text_ends, cuts)
        common = (ends[0][at[0]] == cuts) & (ends[1][at[1]] == cuts)
        pairs, pair = np.unique(ids[0][at[0]] * PAIR + ids[1][at[1]], return_inverse=True)
        held, times = np.unique(text * max(len(pairs), 1) + pair, return_counts=True)
        holder, pair = np.divmod(held, max(len(pairs), 1))
        return {
            "n_a": n[0],
            "n_b": n[1],
            "n_groups": np.bincount(text[common], minlength=count),
            "n_links": np.bincount(text, minlength=count),
            "groups_sha256": self._digests(ids, n, ends, cuts[common]),
            "starts": np.searchsorted(holder, np.arange(count + 1)),
            "at": pair,
            "times": times,
            "pairs": pairs,
            "docs": np.bincount(pair, copies[holder], len(pairs)).astype(np.int64),
        }

    def _digests(self, ids: list, n: list, ends: list, groups: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, spelled as ``a1,a2|b1;a3|b2,b3``; an empty text for one without tokens."""
        group = [np.searchsorted(groups, e) for e in ends]
        spelling = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for side, before in ((0, "left"), (1, "right")):
            place = np.arange(len(ids[side])) + np.searchsorted(group[1 - side], group[side], before)
            last = groups[group[side]] == ends[side]
            spelling[place] = side * self.second_from + 2 * ids[side] + last
        edges = np.concatenate([[0], np.cumsum(n[0] + n[1])]).tolist()
        spelled = self.spelled.__getitem__
        texts = ("".join(map(spelled, spelling[a:b].tolist()))[:-1] for a, b in zip(edges, edges[1:], strict=False))
        return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
TEXT = f"digest:binary,{','.join(f'{m}:bigint' for m in MEASURES)},groups_sha256:string,at:array<int>,times:array<int>"
BLOCK = f"block binary, texts array<struct<{TEXT}>>, pairs array<long>, docs array<long>"


def _row(found: dict, digests: pa.Array) -> pa.RecordBatch:
    """One block as one row, named by the digest of its first text."""
    lists = [pa.ListArray.from_arrays(pa.array(found["starts"], pa.int32()), pa.array(found[c], pa.int32())) for c in ("at", "times")]
    columns = [digests, *(pa.array(found[m], pa.int64()) for m in MEASURES), pa.array(found["groups_sha256"]), *lists]
    texts = pa.StructArray.from_arrays(columns, ["digest", *MEASURES, "groups_sha256", "at", "times"])
    whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return pa.RecordBatch.from_arrays(
        [digests[:1], whole(texts), whole(pa.array(found["pairs"], pa.int64())), whole(pa.array(found["docs"]))],
        ["block", "texts", "pairs", "docs"],
    )


def _aligned(texts: DataFrame, first: bytes, second: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy()) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:], strict=False):
                part = batch.slice(start, end - start)
                if part.num_rows:
                    digests = pa.concat_arrays([part.column("digest")])
                    yield _row(aligner.align(part.column("text").to_pylist(), part.column("copies").to_numpy()), digests)

    return texts.mapInArrow(run, BLOCK)


def _answers(blocks: DataFrame, work: Workspace) -> DataFrame:
    """For the pairs of each block, in their order: the documents that hold each, and whether no pair of its first token has more."""
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "x")).select(
        "block", "at", F.col("x.pairs").alias("pair"), F.col("x.docs").alias("docs")
    )
    counts = work.store(asked.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, token == F.col("token")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = F.array_sort(F.collect_list(F.struct("at", "count", "best")))
    return asked.drop("docs").join(counts, "pair").groupBy("block").agg(answers.alias("answers"))


def align_tokens(docs: DataFrame, first: bytes, second: bytes, work: Workspace) -> DataFrame:
    """How the tokens of two models line up in every whole text.

    ``first`` is a byte-level BPE model (JSON) that is given a space and the text, and
    ``second`` a sentencepiece model that adds the space itself. Returns for every row
    doc_id; n_a and n_b (tokens); n_groups (the shortest stretches in which both sides
    end together); n_links (pairs of tokens that share a byte); n_best (links whose pair
    of ids stands in as many documents as any pair of the same first id); count_sum (the
    documents that hold each link's pair, summed over links); groups_sha256 (of all ids
    in their groups). A text that is null or empty, or that either model does not give
    back byte for byte, has no tokens: all counts are 0 and groups_sha256 is empty.
    Repeated rows count as documents of their own.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(text.alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = texts.select(digest.alias("digest"), "text", "copies", F.octet_length("text").cast("long").alias("size"))
    blocks = work.store(_aligned(texts, first, second), "blocks")

    def summed(t: Column, of_pair) -> Column:
        each = F.zip_with(t["at"], t["times"], lambda at, times: of_pair(F.get("answers", at)) * times)
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    measured = lambda t: F.struct(
        *(t[c].alias(c) for c in ("digest", *MEASURES, "groups_sha256")),
        summed(t, lambda pair: pair["best"].cast("long")).alias("n_best"),
        summed(t, lambda pair: pair["count"]).alias("count_sum"),
    )
    answered = blocks.select("block", "texts").join(_answers(blocks, work), "block", "left")
    measures = work.store(answered.select(F.inline(F.transform("texts", measured))), "measures").hint("rebalance")
    rows = docs.select(F.col("doc_id").cast("long"), digest.alias("digest"))
    return rows.join(measures, "digest").select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over every document."""
    models = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(tokenizer_file(name), "rb") as file:
            models.append(file.read())
    return align_tokens(documents(spark, folder), *models, Workspace(spark, "token-alignment"))
