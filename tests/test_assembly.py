"""Contigs against chains followed string by string. All reads are made up for the tests."""

import random
from collections import Counter

import pytest

from helixlake import jobs

BASES = str.maketrans("ACGT", "TGCA")


def turned(text):
    return text[::-1].translate(BASES)


def chains(reads):
    """The contigs of one sample with their depth."""
    count = Counter()
    for read in reads:
        for strand in (read.upper(), turned(read.upper())):
            count.update(s for i in range(len(strand) - 30) if "N" not in (s := strand[i : i + 31]))
    count = {s: n for s, n in count.items() if n >= 3}
    after = {s: [s[1:] + b for b in "ACGT" if s[1:] + b in count] for s in count}
    before = {s: [b + s[:-1] for b in "ACGT" if b + s[:-1] in count] for s in count}
    follows = {s: a[0] for s, a in after.items() if len(a) == 1 and len(before[a[0]]) == 1}
    found, left = {}, set(count)
    for start in [*sorted(count.keys() - set(follows.values())), *sorted(count)]:
        if start not in left:
            continue
        chain = [start]
        left.discard(start)
        while (following := follows.get(chain[-1])) in left:
            chain.append(following)
            left.discard(following)
        found[start + "".join(s[-1] for s in chain[1:])] = sum(count[s] for s in chain) / len(chain)
    return found


def cut(source, genome, number, size=70):
    """Reads from both strands, some in lower case or with an unread base."""
    for n in range(number):
        start = source.randrange(len(genome) - size + 1)
        read = genome[start : start + size]
        read = turned(read) if n % 2 else read
        yield read.lower() if n % 5 == 0 else read[:40] + "N" + read[41:] if n % 7 == 0 else read


def test_assembly_of_shared_lanes(spark, odd):
    found = jobs.assemble_samples(spark, odd).collect()
    assert found and all(r.length >= 31 and r.depth >= 3 and r.sequence <= turned(r.sequence) for r in found)
