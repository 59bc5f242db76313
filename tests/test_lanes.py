"""Reads of shared lanes, against every comparison made one by one. All reads and sheets are made up for the tests."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from helixlake import jobs
from helixlake.operators import relatedness

READ = "read_key long, run_id string, lane int, barcode string, sequence string, quality_scores string"
SHEET = "run_id string, lane int, barcode string, sample_id string, subject_id string"
ADAPTER = "AGATCGGAAGAGCACACGTCTGAACTCCAGTCACTTGGA"


def bases(source, n):
    return "".join(source.choice("ACGT") for _ in range(n))


def turned(text):
    return text[::-1].translate(str.maketrans("ACGT", "TGCA"))


def library(source):
    """Reads from both strands of a small genome, copies of one stretch, some N and short reads."""
    genome = bases(source, 700)
    for n in range(160):
        start = source.randrange(600) if n % 4 else 100
        text = genome[start : start + source.choice([39, 40, 70, 100])]
        text = turned(text) if n % 3 == 0 else text
        if n % 10 == 0:
            text = text[:20] + "N" + text[21:]
        yield n, text.lower() if n % 7 == 0 else text


def test_overlaps_equal_those_of_every_pair(spark):
    reads = [(n, "r", 1 + n % 2, "s", text) for n, text in library(random.Random(4))]
    want = {}
    for (i, _, lane, _, a), (k, _, other, _, b) in itertools.combinations(reads, 2):
        for x, y in itertools.product((False, True), repeat=2) if lane == other else ():
            one, two = (turned(t.upper()) if f else t.upper() for t, f in ((a, x), (b, y)))
            fits = [n for n in range(40, min(len(one), len(two)) + 1) if one[-n:] == two[:n] and "N" not in two[:n]]
            if fits:
                want[i, k, x, y] = max(fits)
    frame = spark.createDataFrame(reads, "read_key long, run_id string, lane int, sample_id string, sequence string")
    found = {(r.read_a, r.read_b, r.a_reversed, r.b_reversed): r.overlap for r in relatedness.read_overlaps(frame).collect()}
    assert found == want and len(want) > 500


def test_reads_are_turned_before_they_meet(spark):
    reads = [(n, "r", 1, "s", text) for n, text in library(random.Random(5))][:4]
    found = relatedness.read_overlaps(spark.createDataFrame(reads, "read_key long, run_id string, lane int, sample_id string, sequence string"))
    assert "translate(" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("sketch", [300, 2_000])
def test_related_samples_are_close_to_exact_overlap(spark, monkeypatch, sketch):
    monkeypatch.setattr(relatedness, "SKETCH", sketch)
    source = random.Random(5)
    shared, genomes = bases(source, 1500), {}
    for n in range(6):
        genomes[f"s{n}"] = shared[: n * 300] + bases(source, 1500 - n * 300)
    reads = [(s, part) for s, g in genomes.items() for i in range(0, 1500, 50) for part in (g[i : i + 100], turned(g[i : i + 100]))]
    reads += [("tiny", "ACGT"), ("once", bases(source, 90))]
    subjects = {"s0": "x", "s1": "x", "s4": "y", "s5": "z", "tiny": "z", "absent": "x"}
    sheet = spark.createDataFrame([("r", 1, "", s, x) for s, x in subjects.items()] + [("r", 1, "", "s1", None)], SHEET)
    kmers = defaultdict(Counter)
    for s, text in reads:
        kmers[s].update(min(text[i : i + 21], turned(text[i : i + 21])) for i in range(len(text) - 20))
    sets = {s: {k for k, n in kmers[s].items() if n > 1} for s in {s for s, _ in reads}}
    found = relatedness.related_samples(spark.createDataFrame(reads, "sample_id string, sequence string"), sheet).collect()
    for r in found:
        union = len(sets[r.sample_a] | sets[r.sample_b])
        assert r.similarity == pytest.approx(len(sets[r.sample_a] & sets[r.sample_b]) / union if union else 0, abs=0.1 if sketch < 1000 else 0.001)
    shown = {(r.sample_a, r.sample_b): r.same_subject for r in found}
    assert shown[("s0", "s1")] is True and shown[("s4", "s5")] is False and shown[("s3", "s4")] is None and shown[("s5", "tiny")] is True
    assert ("s0", "s5") not in shown and ("once", "s0") not in shown


def test_lane_jobs_over_odd_tables(spark, odd):
    reads = spark.read.parquet(f"{odd}/run_reads.parquet").count()
    assert jobs.demultiplex_runs(spark, odd).count() == reads
    published = jobs.ingest_runs(spark, odd)
    assert 0 < published.count() < reads
    assert published.filter("read_length <> length(sequence) or sample_id is null or quality_scores rlike '[!-4]$'").count() == 0
