import random
from collections import Counter

import numpy as np
import pytest

from helixlake import jobs


def curated(spark, path):
    return [tuple(r) for r in jobs.ingest_batch(spark, path).collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cycle_quality_profile(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = {}
    for read in curated(spark, path):
        for cycle, (base, quality) in enumerate(zip(read[1].upper(), read[2], strict=True), 1):
            want.setdefault((read[5], cycle), []).append((base, ord(quality) - 33))
    got = {(r.sample_id, r.cycle): r for r in jobs.cycle_quality_profile(spark, path).collect()}
    assert set(got) == set(want)
    for key, seen in want.items():
        bases = Counter(b for b, _ in seen)
        assert (got[key].reads, got[key].n_bases) == (len(seen), bases["N"])
        assert got[key].mean_quality == pytest.approx(sum(q for _, q in seen) / len(seen))
        assert got[key].gc_percent == pytest.approx(100 * (bases["G"] + bases["C"]) / len(seen))


def spectrum(reads, k):
    seen = Counter()
    for sample, text in reads:
        text = text.upper()
        for kmer in (text[i : i + k] for i in range(len(text) - k + 1)):
            if "N" not in kmer:
                other = kmer[::-1].translate(str.maketrans("ACGT", "TGCA"))
                seen[sample, min(kmer, other)] += 1
    return Counter((sample, n) for (sample, _), n in seen.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kmer_spectrum(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = spectrum([(r[5], r[1]) for r in curated(spark, path)], 21)
    got = {(r.sample_id, r.occurrences): r.kmers for r in jobs.kmer_spectrum(spark, path).collect()}
    assert got == dict(want)
