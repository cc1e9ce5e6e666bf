"""Phrase collocations against a plain count of every phrase. All texts are made up."""

import random
import re
from collections import Counter

import pytest
from washlens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def made_texts():
    rnd = random.Random(3)
    words = ["red", "Ant", "sea", "hill", "of", "éa", "a b", "tin"]
    texts = [" ".join(rnd.choice(words) + rnd.choice(["", "", "", ".", ",\t", "\n"]) for _ in range(rnd.randrange(60))) for _ in range(900)]
    texts += ["the old Grey mare walks. the old grey"] * 40 + ["ha ha ha ha ha ha", "", None, " ;; \n", "x " * 40_000]
    rows = [(k, t, ["en", "de", None, "und"][k % 4], "clash", 1) for k, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[7], "en", None, None), (6, "another text of a known id " * 31, "en", None, None)]


def counted(rows):
    n = Counter()
    for _, text, lang, _, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und", ()] += len(words)
            n.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return n


def expected(n, least=30, top=2000):
    found = {}
    for (lang, words), a in n.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(2_000_000 * a // (n[lang, words[:k]] + n[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words), n[lang, words[:k]], n[lang, words[k:]], words))
    rows = set()
    for lang, listed in found.items():
        inside = Counter()
        for _, a, _, _, _, words in listed:
            for k in range(2, len(words)):
                for i in range(len(words) - k + 1):
                    inside[words[i : i + k]] = max(inside[words[i : i + k]], -a)
        alone = sorted((r for r in listed if 100 * inside[r[5]] < 80 * -r[1]), key=lambda r: (r[0], r[1], r[2].encode()))
        rows |= {(lang, i + 1, r[2], -r[1], r[3], r[4], n[lang, ()], -r[0]) for i, r in enumerate(alone[:top])}
    return rows


def test_collocations_equal_a_plain_count(spark):
    rows = made_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(counted(rows))
    assert len(want) > 50 and {tuple(r) for r in phrases.collocations(docs).collect()} == want
    assert {tuple(r) for r in phrases.collocations(docs, top=3).collect()} == expected(counted(rows), top=3)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [4, 9])
def test_colliding_fingerprints_are_told_apart(spark, bits, monkeypatch):
    monkeypatch.setattr(phrases, "RECOUNTED", 5)
    rows = made_texts()
    found = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=30, bits=bits).collect()
    want = {(lang, " ".join(words), len(words), a) for (lang, words), a in counted(rows).items() if a >= 30}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
