"""Corpus operations on small tables made up for the tests, odd rows included."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.llm import (
    language,
    line_dedup,
    mixing,
    quality,
    simhash,
    spotsigs,
    token_shards,
    toxicity,
    winnowing,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain rows, a repeated row, nulls in every column, empty and long texts, and a
    column whose name the operations also use."""
    rows = [(i, _prose(i), "en", f"s{i % 3}", "x") for i in range(12)]
    rows += [rows[0], (20, rows[1][1], "en", "s1", "x"), (21, None, None, None, None), (22, "", "en", "s0", "x")]
    rows += [(None, _prose(99), "en", "s2", "x"), (23, _prose(7, 20_000), "en", "s1", "x"), (24, " \n\t ", None, "s1", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_mix_reaches_targets(spark, docs, none):
    many = spark.createDataFrame([(i, "w " * (1 + i % 40), None, None if i % 5 == 0 else f"s{i % 5}", "x") for i in range(3000)], SCHEMA)
    found = mixing.mix_sources(many)
    rows = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 40 for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(found.agg(F.sum("size")).first()[0])
    assert found.where("taken > 3 * size").count() == 0
    assert sorted(found.collect()) == sorted(mixing.mix_sources(many).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(none).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 5)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (1.0, 2.0, 3.0), 3.0).collect()}
    assert found == {"a": pytest.approx(30), None: pytest.approx(15), "b": pytest.approx(970)}


def test_token_shards_round_trip(docs, none, tmp_path):
    vocabulary = token_shards.load_vocabulary()
    shards = token_shards.write_token_shards(docs, f"file://{tmp_path}/all", vocabulary)
    found = token_shards.read_token_shards(shards).orderBy("start").collect()
    tokenizer = token_shards.Encoder(vocabulary).tokenizer
    expected = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == [i for i, _ in expected]
    start = 0
    for row, (_, text) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_shards.END_ID]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert {r.doc_id for r in token_shards.read_token_shards(shards, [3, 22]).collect()} == {3, 22}
    empty = token_shards.write_token_shards(none, f"file://{tmp_path}/none", vocabulary)
    assert token_shards.read_token_shards(empty).count() == 0


def test_pieces_encode_like_whole_texts():
    encoder = token_shards.Encoder(token_shards.load_vocabulary())
    for text in ("a  b", " a\n b \n\n c", "it's  \t x", "é  ü  ", "1 2,3 <|endoftext|> z", ""):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == whole


def test_words_stay_known_for_the_next_task(monkeypatch):
    encoder = token_shards.Encoder(token_shards.load_vocabulary())
    text = " ".join(f"w{i:x}" for i in range(100_000))  # made-up words
    first = encoder.encode([text])
    encoder.forget()
    learned = []
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    assert encoder.encode([text]) == first
    assert not learned


def test_contamination_matches_brute_force(spark, docs, none):
    texts = [_prose(i) for i in range(12)]
    items = [(1, " ".join(texts[2].split()[5:25])), (2, " ".join(texts[3].upper().split()[:12])), (3, None), (4, texts[4].split()[7]), (None, texts[5])]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in winnowing.contamination(docs, items).collect()}
    assert (found[2].n_hit, found[2].item_ids, found[2].contaminated) == (20, ["1"], True)
    assert (found[3].n_hit, found[3].item_ids) == (12, ["2"])
    assert found[4].n_hit >= 1 and "4" in found[4].item_ids and not found[4].contaminated
    assert (found[5].n_hit, found[5].n_words) == (80, 80)
    assert (found[21].n_words, found[21].n_hit, found[22].contaminated) == (0, 0, False)
    kept = winnowing.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {2, 3, 5}.isdisjoint(r.doc_id for r in kept.collect())
    assert winnowing.contamination(none, items).count() == 0
    assert winnowing.contamination(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_languages(spark, docs, none):
    rng = random.Random(1)
    words = {"x": ["kala", "mosu", "tira", "venopa"], "y": ["schter", "grumpf", "dlach", "worktz"]}
    rows = [(i, " ".join(rng.choice(words["xy"[i % 2]]) for _ in range(60)), "xy"[i % 2]) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_languages(table.where("doc_id < 40"))
    found = language.identify_languages(table.where("doc_id >= 40"), known)
    assert found.where("language.lang <> lang or not language.accepted").count() == 0
    odd = language.identify_languages(docs.where("doc_id in (21, 22, 24)"), known)
    assert {r.language.lang for r in odd.collect()} == {"und"}
    assert language.keep_recognised(none).count() == 0
    gaps = table.withColumn("lang", F.when(F.col("doc_id") % 8 > 1, F.col("lang")))
    filled = language.keep_recognised(gaps)
    assert filled.columns == gaps.columns
    assert sorted((r.doc_id, r.lang) for r in filled.collect()) == [(i, lang) for i, _, lang in rows]


def test_simhash_classes_match_brute_force(spark, docs, none):
    rng = random.Random(5)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for i in range(100, 160):
        text = _prose(i % 7, 400).split()
        text[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    prints = [simhash.fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    least = {k: min((i for (i, _), r in zip(rows, root, strict=True) if r == k and i is not None), default=None) for k in root}
    expected = sorted(str((i, least[r])) for (i, _), r in zip(rows, root, strict=True))
    found = simhash.near_duplicate_classes(table).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in found) == expected
    assert simhash.keep_representatives(docs).columns == docs.columns
    assert simhash.near_duplicate_classes(none).count() == 0


def test_one_representative_without_or_with_repeated_ids(spark):
    a, b, c, d = (_prose(i) for i in range(4))
    rows = [(None, a), (None, a), (None, b), (5, c), (5, d), (6, c), (5, c), (None, d)]
    kept = simhash.keep_representatives(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (None, b), (5, c), (5, d)]))


def test_repeated_passages_go_from_later_documents(spark, docs, none):
    one, two, own = _prose(1, 40), _prose(2, 60), _prose(3, 50)
    rows = [(1, f"{one}\n\n{two}"), (2, f"head\n{two}\n{own}\n{one}"), (3, f"head\n{_prose(4, 9)}"), (4, None), (1, f"{one}\n\n{two}")]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, f"head\n{own}" if i == 2 else t or "") for i, t in rows)
    assert line_dedup.remove_repeated_passages(docs).count() == docs.count()
    assert line_dedup.remove_repeated_passages(none).count() == 0


def test_an_edit_in_a_paragraph_hides_one_sentence(spark):
    sentences = [_prose(i, 15) + "." for i in range(8)]
    edited = [*sentences[:3], "An edited sentence.", *sentences[4:]]
    rows = [(1, " ".join(sentences)), (2, "Head.\n" + " ".join(edited) + "\nTail.")]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "Head.\nAn edited sentence.\nTail."}


def test_passages_within_sentences_and_from_several_documents_go(spark):
    passage = _prose(1, 200).split()
    rows = [(1, " ".join([_prose(2, 40), *passage[:120], _prose(3, 40)])), (2, "\n".join([_prose(4, 9) + ".", " ".join(passage), _prose(5, 9)]))]
    rows += [(3, " ".join([_prose(6, 30), *passage[60:180], _prose(7, 30)])), (4, " ".join([_prose(8, 30), *passage[100:151], _prose(9, 30)]))]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    left, seen = {r.doc_id: r for r in found.collect()}, set()
    runs = lambda text: {tuple(text.split()[i : i + 51]) for i in range(len(text.split()) - 50)}
    for doc_id, text in rows:
        assert runs(left[doc_id].text).isdisjoint(seen)
        assert set(text.split()) - set(passage) <= set(left[doc_id].text.split())
        seen |= runs(text)
    assert left[1].text == rows[0][1] and all(left[i].n_deleted == 1 for i in (2, 3, 4))


def test_spot_signatures(spark, docs, none):
    found = spotsigs.fingerprints(docs)
    assert found.count() == docs.count() and spotsigs.fingerprints(none).count() == 0
    assert found.groupBy("fingerprint").count().where("count > 1").count() == 3  # two texts with copies; texts without words
    a = "the cat sat on the mat and the dog ran to the old barn"
    assert spotsigs.likeness(spotsigs.signatures(a), spotsigs.signatures(a.upper() + "!")) == 1.0
    assert spotsigs.likeness(frozenset(range(3)), frozenset(range(9)), 0.8) == 0.0


def test_quality_rules(spark, docs):
    rows = [(i, _prose(i) if i % 2 else re.sub(" ", " ### ", _prose(i)), float(i % 2)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    ensemble = quality.fit_rules(table.where("doc_id < 80"))
    scored = quality.score_quality(table.where("doc_id >= 80"), ensemble)
    assert scored.where("(quality_score >= 0.5) <> (label = 1)").count() == 0
    odd = quality.score_quality(docs, quality.fit_rules(table.where("false")))
    assert {r.quality_score for r in odd.collect()} == {0.5}


def test_toxicity(spark, docs):
    insult = lambda i: f" grobian{i % 3} knilch you lout"  # made-up insults
    rows = [(i, _prose(i, 40) + (insult(i) * 2 if i % 3 == 0 else ""), float(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = toxicity.ToxicityModel(table.where("doc_id < 450"))
    scored = model.score(table.where("doc_id >= 450"))
    assert scored.where("(toxicity >= 0.3) <> (label = 1)").count() <= 3
    odd = model.score(docs)
    assert odd.count() == docs.count() and odd.where("toxicity is null or toxicity not between 0 and 1").count() == 0
