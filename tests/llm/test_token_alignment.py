import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from helixlake.llm import token_alignment
from helixlake.llm.batches import Workspace
from helixlake.llm.byte_bpe import tokenizer_file
from helixlake.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_corpus, align_tokens


@pytest.fixture(scope="module")
def models():
    return [open(tokenizer_file(name), "rb").read() for name in (BYTE_LEVEL_FILE, PIECE_FILE)]


def spans(tokens):
    at, out = 0, []
    for number, token in tokens:
        out.append((number, at, at + len(token)))
        at += len(token)
    return out


class PlainAligner:
    """Every pair of tokens compared, with the libraries named for each file."""

    def __init__(self, models):
        self.a = tokenizers.Tokenizer.from_str(models[0].decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
        # Known texts show which byte each character of a byte-level token stands for.
        self.byte = {}
        for text in [*map(chr, range(256)), *map(chr, range(256, 0x800, 64)), *map(chr, range(0x800, 0xD800, 4096)), "\uffff", *map(chr, range(0x10000, 0x110000, 1 << 18)), "\U0010ffff"]:
            ids = self.a.encode(text, add_special_tokens=False).ids
            self.byte |= dict(zip("".join(self.a.id_to_token(i) for i in ids), text.encode(), strict=True))

    def spans(self, text):
        if not text:
            return [], []
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        b = self.b.encode(text)
        a = [(i, bytes(self.byte.get(c, 0) for c in self.a.id_to_token(i))) for i in a]
        b = [
            (i, bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode())
            for i in b
        ]
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            return [], []
        return spans(a), spans(b)


def expected(rows, models):
    plain = PlainAligner(models)
    links, shown = {}, {}
    for n, (_, text) in enumerate(rows):
        a, b = plain.spans(text)
        links[n] = [(x, y) for x, s, e in a for y, t, f in b if max(s, t) < min(e, f)]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(x) for x, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        shown[n] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    return Counter(
        (rows[n][0], n_a, n_b, n_groups, len(links[n]), sum(counts[p] == highest[p[0]] for p in links[n]), sum(counts[p] for p in links[n]), digest)
        for n, (n_a, n_b, n_groups, digest) in shown.items()
    )


def test_measures_equal_those_of_every_token_pair(spark, models, monkeypatch):
    """Small blocks, copies, special strings, texts that one model changes, and odd white space."""
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    texts = [
        "The quick brown fox jumps over the lazy dog.", "Unbelievably, tokenizers disagree about antidisestablishmentarianism!",
        "Größe, naïveté und Übermut", "日本語のテキスト", "smile 🙂 twice 🙂🙂", "<|endoftext|> and </s> are plain text", "a  b   c\n\n\td ",
        " leading", "x", " ", "▁ looks like a space", "nul \x00 byte", "12345678901234567890", None, "", "é composed?",
    ]
    rows = [(n, t) for n, t in enumerate(texts * 2 + texts[:3])] + [(None, texts[0]), (3, texts[1])]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, block int")
    found = align_tokens(frame, *models, Workspace(spark, "test"))
    assert Counter(tuple(r) for r in found.collect()) == expected(rows, models)
    assert align_tokens(frame.limit(0), *models, Workspace(spark, "test")).collect() == []


def test_alignment_of_the_documents(spark, small, models):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    short = docs.where("length(text) < 1500 or text is null")
    found = align_tokens(short, *models, Workspace(spark, "test"))
    assert Counter(tuple(r) for r in found.collect()) == expected([tuple(r) for r in short.collect()], models)
    whole = align_corpus(spark, small)
    assert whole.count() == docs.count()
    assert whole.where("n_links < n_a or n_links < n_b or n_best > n_links").count() == 0


def test_very_long_words_and_blanks(models):
    aligner = token_alignment.Aligner(*models)
    found = aligner.align(["word " * 100_000, " " * 200_000 + "x", "a" * 300_000], np.ones(3))
    assert (found["n_a"] > 0).all()
    assert found["n_links"][0] == found["n_groups"][0]
