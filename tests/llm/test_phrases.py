"""Phrases against counts of plain loops, on texts made up for the tests."""

import random
import re
from collections import Counter

from flatscope.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, a long, part int, hash string"


def expected(rows, least, most):
    count = {}
    for lang, text in rows:
        found = count.setdefault(lang or "und", [Counter(), Counter(), Counter()])
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for k in range(3):
                found[k].update(tuple(words[i:i + k + 1]) for i in range(len(words) - k))
    answer = []
    for lang, found in count.items():
        f = {p: n for c in found for p, n in c.items()}
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(n >= least and 100 * n >= 50 * a and phrase in (p[:2], p[1:]) for p, n in found[2].items() if len(phrase) == 2):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(found[0].values())
        answer += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:most], start=1)]
    return sorted(answer)


def texts(seed=1):
    rng = random.Random(seed)
    words = ["ab", "Cd", "é", "\x01", "ab\x01", "e", "ß", "x-y", " "]
    rows = [(rng.choice(["xa", "xb", None]), "".join(rng.choices(words, [9, 5, 3, 1, 1, 3, 1, 1, 1])[0] + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n"])
                                                     for _ in range(rng.randrange(40)))) for _ in range(300)]
    return rows + [("xa", None), ("xb", ""), (None, " . "), ("xc", "only once"), ("xa", "ab " * 20_000), ("xa", "z" * 50_000)]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = texts()
    df = spark.createDataFrame([(1, lang, t, "p", 1, 2, "h") for lang, t in rows], SCHEMA)
    for least, most, size in ((10, 2000, 8_000_000), (3, 7, 500)):
        monkeypatch.setattr(phrases, "SLICE_BYTES", size)
        got = sorted(tuple(r) for r in phrases.collocations(df, least, most).collect())
        assert got == expected(rows, least, most) and len(got) > 10
    assert phrases.collocations(df.filter("doc_id = 2")).count() == 0
