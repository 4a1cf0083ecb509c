"""Phrases against a count of every word sequence, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from roomsense.llm import phrases

SCHEMA = "doc_id long, text string, lang string, word string"


def _expected(rows, least, top):
    texts, out = {}, []
    for _, text, lang, _ in rows:
        texts.setdefault(lang or "und", []).append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for lang, of_lang in texts.items():
        f, n = Counter(), 0
        for piece in (p for text in of_lang for p in re.split(r"[.,;:!?\x0A-\x0D]", text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {(q[i : i + k], b) for q, b in known.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        found = []
        for p, a in known.items():
            if (p, a) not in inner:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        ranked = enumerate(sorted(found)[:top], start=1)
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in ranked]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = ["the", "of", "Ähre", "x y", "\x00", "a"]
    rare = [f"w{i}" for i in range(40)]

    def text(words):
        drawn = (rng.choice(common) if rng.random() < 0.7 else rng.choice(rare) for _ in range(words))
        return "".join(w + rng.choice(["  ", " ", " ", " ", "\t", ". ", ",", "\n"]) for w in drawn)

    made = [(i, text(rng.choice([0, 1, 30, 200])), rng.choice(["en", "de", None]), None) for i in range(60)]
    return [*made, *[made[3]] * 20, (70, None, "en", ""), (None, "THE OF the of " * 2000, "de", ""), (71, "", None, ""), (72, " .\n", "fr", "")]


@pytest.mark.parametrize("top", [5, 1000])
def test_phrases_match_full_count(spark, rows, top, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = _expected(rows, 10, top)
    assert len(expected) > 3 * top / 2 or top > 5
    assert sorted(map(tuple, phrases.mine_phrases(docs, 10, top).collect())) == expected
    # Suffixes of very frequent words are shared out to many tasks.
    monkeypatch.setattr(phrases, "HEAVY_SHARE", 0.01)
    monkeypatch.setattr(phrases, "TASK_SUFFIXES", 500)
    assert sorted(map(tuple, phrases.mine_phrases(docs, 10, top).collect())) == expected


def test_no_documents_and_job(spark, data_root):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    job = phrases.phrases_job(spark, f"{data_root}/odd")
    assert job.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and job.count() > 0
