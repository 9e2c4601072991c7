"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np

from kiln.llm import collocations


def plain(rows, min_count, top):
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            piece = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    result = []
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and count[p[i:j]] == a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                cuts = [(1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_equals_a_plain_count(spark):
    random = np.random.default_rng(3)
    words = np.array(["the", "The", "new", "york", "city", "état", "Ä", "ä", "of", "x y", "\U0001F642", "ﬁn", "to\tbe"])
    weight = np.array([6, 2, 3, 3, 2, 1, 1, 1, 4, 1, 1, 1, 2]) / 28
    texts = [" ".join(random.choice(words, 60, p=weight)) + "." + "new york city of the,\n" * (n % 7) for n in range(120)]
    rows = [(text, ("en", "fr", None)[n % 3]) for n, text in enumerate(texts)]
    rows += [(None, "en"), ("", "en"), (" .\t, ", "de"), ("one two", "es"), ("a " * 5000, "en"), *rows[:9]]
    docs = spark.createDataFrame([(*row, 1, "z") for row in rows], "text string, lang string, w1 int, n string")
    for top in (15, 2000):
        got = sorted(tuple(row) for row in collocations.collocations(docs, min_count=20, top=top).collect())
        assert got == plain(rows, 20, top) and len(got) > 40
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = spark.createDataFrame([("en", ["a", "b"], 10**13), ("en", ["a"], 10**13), ("en", ["b"], 10**13), ("en", [], 3 * 10**13)],
                                 "lang string, words array<string>, n bigint")
    assert [tuple(r) for r in collocations.best_phrases(rows).collect()] == [
        ("en", 1, "a b", 10**13, 10**13, 10**13, 3 * 10**13, 3000)]
