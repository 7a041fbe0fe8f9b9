"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from strata.llm import collocations
from strata.llm.collocations import mine_collocations

COLUMNS = "text string, lang string, n long, phrase string, score int"


def brute_force(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def mined(spark, rows, **settings):
    docs = spark.createDataFrame([(text, lang, 7, "x", 1) for text, lang in rows], COLUMNS)
    return sorted(tuple(r) for r in mine_collocations(docs, **settings).collect())


def texts():
    pick = random.Random(5)
    words = [a + b for a in "bdgklm" for b in ("a", "É", "é", "O")]
    rows = [("".join(pick.choice(words) + pick.choice([" "] * 8 + ["\t ", ". ", "\n", ",", " \x0b"]) for _ in range(pick.randrange(400))),
             pick.choice(["en", "de", None])) for _ in range(60)]
    return rows + [(None, "en"), ("", "fr"), (" .\n", "fr"), ("one", "und"), ("New York City " * 500, "en"), ("new york", "en")] * 2


def test_matches_a_count_of_every_phrase(spark):
    rows = texts()
    expected = brute_force(rows, 3, 40)
    assert len(expected) == 120
    assert mined(spark, rows, least=3, top=40) == expected


def test_counts_add_up_over_small_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 500)
    rows = texts()
    parts = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    whole = {(r.lang, r.phrase): r.a for r in mine_collocations(parts, least=3, top=40).collect()}
    assert whole == {(lang, p): a for lang, _, p, a, *_ in brute_force(rows, 3, 40)}


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    def counted(docs, *_):
        rows = [("en", 0, "", 9 * 10**12), ("en", 1, "a", 4 * 10**12), ("en", 1, "b", 3 * 10**12 + 1), ("en", 2, "a b", 3 * 10**12)]
        return spark.createDataFrame(rows, "lang string, size int, phrase string, n long")

    monkeypatch.setattr(collocations, "phrase_counts", counted)
    a, l, r = 3 * 10**12, 4 * 10**12, 3 * 10**12 + 1
    assert mined(spark, [("", "en")]) == [("en", 1, "a b", a, l, r, 9 * 10**12, 10**6 * a * a // (l * r))]


def test_nothing_to_find(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(None, None), ("a b", "en")]) == []
