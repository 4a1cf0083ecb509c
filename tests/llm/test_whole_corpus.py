"""Corpus operations on whole tables, and as a pipeline."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomsense.llm import mixing, spotsigs, winnowing


def test_mix_of_the_corpus_matches_its_targets(spark, sf_small):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "source", "text").collect()}
    sizes = {i: len(re.findall("[^\x20\x09-\x0D]+", r.text or "")) for i, r in texts.items()}
    sources = sorted({r.source for r in texts.values()}, key=lambda s: (s is None, s))
    total = {s: sum(sizes[i] for i, r in texts.items() if r.source == s) for s in sources}
    # Raise a common level until the capped targets use up all words.
    weight = {s: 1 + at % 3 for at, s in enumerate(sources)}
    low, high = 0.0, 3.0 * sum(total.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * total[s], level * weight[s]) for s in sources) < sum(total.values()) else (low, level)
    found = mixing.mix_documents_job(spark, sf_small).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in found} == {i: (sizes[i], total[r.source]) for i, r in texts.items()}
    for s in sources:
        rows = [r for r in found if r.source == s]
        assert all(r.target == pytest.approx(min(3 * total[s], high * weight[s])) and r.taken <= 3 * r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows)


def test_long_documents_have_higher_odds_of_a_copy(spark):
    rows = [(i, "w " * (400 if i % 2 else 100), "ab"[i // 2 % 2]) for i in range(12_000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source = 'a'")
    share = {r["size"]: r.share for r in found.groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    odds = {size: p / (1 - p) for size, p in share.items()}
    assert odds[400] / odds[100] == pytest.approx(2.0, rel=0.2)  # the root of four times the words


def test_similar_fingerprints_match_all_pairs(spark):
    rng = random.Random(4)
    sets = [frozenset(rng.sample(range(60), rng.randint(1, 30))) for _ in range(60)]
    for known in list(sets):
        changed = set(known) - set(rng.sample(sorted(known), min(len(known) - 1, rng.randint(0, 3))))
        sets.append(frozenset(changed | set(rng.sample(range(60), rng.randint(0, 2)))))
    names = {spotsigs.as_fingerprint(s): s for s in sets}
    want = {(a, b) for a in names for b in names if a < b and spotsigs.likeness(names[a], names[b]) >= 0.8}
    found = spotsigs.similar_fingerprints(spark.createDataFrame([(n,) for n in [*names, "", *names]], "fingerprint string"))
    pairs = [(r.a, r.b) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) > 20 and set(pairs) == want


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    found = sorted(corpus_pipeline.run(spark, sf_tiny).collect(), key=lambda r: r.start)
    assert found and found[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    kept = {r.doc_id for r in found}
    texts = [r.text for r in docs.collect() if r.doc_id in kept]
    assert len(texts) == len(kept) == len(set(texts))
    hit = winnowing.contamination(docs, spark.read.parquet(f"{sf_tiny}/benchmark.parquet")).where("contaminated")
    assert not kept & {r.doc_id for r in hit.collect()}
