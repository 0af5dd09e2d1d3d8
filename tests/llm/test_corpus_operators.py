"""The corpus operators against brute force, on rows made up for the tests.

Every operator also meets odd rows: nulls, empty and long texts, repeated rows,
extra columns whose names the operators use themselves, and an empty table.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from flatscope.llm import bpe, exact, language, lines, packing, quality, simhash, topk, toxicity, url_rules

SYLLABLES = {"xa": ["lor", "min", "ta", "sed", "qui"], "xb": ["ška", "vně", "pro", "dzy", "uch"]}
SCHEMA = ("doc_id long, text string, hash string, good string, words string, n long, first string, bits string, "
          "gone string, step string, bucket string")


def prose(rng, lang="xa", words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def table(spark, texts, start=0):
    rows = [(start + i, t, "h", "g", "w", 1, "f", "b", "x", "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rng = random.Random(1)
    same = prose(rng)
    return [None, "", " \n ", "é", "…", same, same, same, same + "\n" + same, "a" * 50_000, "word " * 30_000, "\n" * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    df = table(spark, odd_texts())
    return df.unionByName(df.filter("doc_id = 5")).cache()


def test_exact_duplicates_with_a_very_common_text(spark):
    rng = random.Random(2)
    texts = [prose(rng, words=3) for _ in range(300)] + ["common"] * 200 + [None, "", "a", "A", "a "] * 2
    rng.shuffle(texts)
    for keep, best in (("smallest", min), ("largest", max)):
        groups = {}
        for i, t in enumerate(texts):
            groups.setdefault(t or "", []).append(i)
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
               for r in exact.exact_duplicates(table(spark, texts), keep=keep).collect()}
        assert got == {i: (best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_repeated_ids_and_texts_split_over_several_tasks(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (1, "b"), (1, "b"), (2, "b"), (None, "a")] + [(i, f"{i:05}") for i in range(100, 8000)] + [(i, "00100") for i in range(3)]
    counts = {}
    for _, t in rows:
        counts[t] = counts.get(t, 0) + 1
    for tasks in (1, 4, 8000):
        got = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), tasks=tasks).collect()
        assert len(got) == len(rows)
        sizes = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in counts.items()}
        assert all(r.group_size == sizes[r.text_sha256] for r in got)
        assert {r.keep_id for r in got if r.group_size == 4 and r.doc_id is not None} == {0, 1}


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    base = [prose(rng, words=60) for _ in range(25)]
    texts = base + [b.replace(" ", "  ", 5).upper() for b in base[:5]]
    texts += [" ".join(w if rng.random() > 0.02 else "zz" for w in base[i % 4].split()) for i in range(120)] + [None, "", "one", "one two"]
    got = simhash.near_duplicates(table(spark, texts)).collect()
    marks = {r.doc_id: int(r.fingerprint, 16) for r in got}
    for i, t in enumerate(texts):
        words = (t or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert marks[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    name = {i: i for i in marks}
    while True:
        new = {i: min(name[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        if new == name:
            break
        name = new
    assert {r.doc_id: r.component_id for r in got} == name
    assert len(set(name.values())) < len(name)


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 16)
    pairs = [1 << i | 1 << j for i in range(24) for j in range(i)]
    near = pairs + [0x7FFF << 48 | 1 << i for i in range(40)] + [0x7FFF << 40 | 0xFF]
    links = simhash.close_pairs(spark.createDataFrame([(x,) for x in near], "bits long"), 3).collect()
    name = {x: x for x in near}
    for _ in near:
        for r in links:
            name[r.a] = name[r.b] = min(name[r.a], name[r.b])
    want = {x: x for x in near}
    while (new := {x: min(want[y] for y in near if (x ^ y).bit_count() <= 3) for x in near}) != want:
        want = new
    assert name == want and len(set(want.values())) == 3


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.3, (150, 7)))]
    vectors += [(200 + i, vectors[3][1]) for i in range(9)]
    odd = [(300, None), (301, [0.1, None] + [0.0] * 5), (302, [float("nan")] * 7), (303, [float("inf")] * 7), (304, []), (305, [0.5, 0.5])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in topk.nearest(df, df.filter("vec_id % 10 = 3 OR vec_id >= 300")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in vectors}
    want = {i: [(k + 1, j, s) for k, (s, j) in enumerate(sorted(((int(q @ v), j) for j, v in whole.items() if j != i), key=lambda x: (-x[0], x[1]))[:5])]
            for i, q in whole.items() if i % 10 == 3}
    assert {i: sorted(v) for i, v in got.items()} == want


def test_url_rules(spark):
    urls = ["http://Example.NET/en/x?y=/de/", "https://a.example.net/en/", "http://example.net", "http://notexample.net/en/", "x", None, "",
            "http://b.org/fr/1#2", "http://b.org/frx", "ftp://example.com/de/x", "http://c.example.com/de", "://net/", "http://shop.a.example.net/en/sale"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.example.net", "/", "block"), (None, "/", "block"), ("org", "/fr/", "block")]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls * 40)], "page_id long, url string, key string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.apply_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls) * 40
    answers = [got[i] for i in range(len(urls))]
    assert all(got[i] == answers[i % len(urls)] for i in got)
    assert [a[2:] for a in answers] == [
        ("example.net/en/", "allow"), ("example.net/en/", "allow"), (None, "allow"), ("net/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("org/fr/", "block"), (None, "allow"), ("example.com/de/", "block"), (None, "allow"), ("net/", "block"),
        ("example.net/en/", "allow")]
    assert answers[0][:2] == ("example.net", "/en/x") and answers[4][:2] == ("", "") and answers[2][:2] == ("example.net", "")


def test_repeated_passages_stay_once(spark):
    rng = random.Random(5)
    passage, short = prose(rng, words=60), "a short line"
    own = [prose(rng, words=30) for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{short}", f"{passage}\n{own[1]}", f"{own[2]}\n{short}\n{own[3]}\n{passage}\n{passage}", own[4], passage, None, ""]
    got = {r.doc_id: r.text for r in lines.remove_repeated_chunks(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: own[1], 2: f"{own[2]}\n{short}\n{own[3]}", 3: own[4], 4: "", 5: None, 6: ""}
    for text in (*texts[:3], "\n\n", "x"):
        assert "\n".join(c for _, c, _ in lines.line_chunks(text)) == text


def test_repeated_passages_of_short_lines_go_whole(spark):
    """Against every run of lines of more than 25 words that an earlier text has."""
    rng = random.Random(10)
    passage = [prose(rng, words=12) for _ in range(5)]
    few = [prose(rng, words=3) for _ in range(6)] + [""]
    around = lambda: [prose(rng, words=rng.randrange(3, 12)) for _ in range(4)]
    parts = [[*around(), *passage, *around()] for _ in range(12)]
    parts += [[*rng.choices(few, k=30), *passage[rng.randrange(5):], *rng.choices(few, k=30)] for _ in range(30)]
    got = {r.doc_id: r.text for r in lines.remove_repeated_chunks(table(spark, ["\n".join(p) for p in parts])).collect()}
    assert all(got[i] == "\n".join(parts[i][:4] + parts[i][9:]) for i in range(1, 12))
    earlier = set()
    for i, p in enumerate(parts):
        runs = [(a, b) for a in range(len(p)) for b in range(a + 1, len(p) + 1) if p[a] and p[b - 1] and len(" ".join(p[a:b]).split()) > 25]
        gone = {k for a, b in runs if tuple(p[a:b]) in earlier for k in range(a, b)}
        assert got[i] == "\n".join(line for k, line in enumerate(p) if k not in gone)
        earlier |= {tuple(p[a:b]) for a, b in runs}


def test_different_chunks_with_one_hash_stay(spark, monkeypatch):
    monkeypatch.setattr(lines, "_PRIME", 0)  # only a chunk's last line then counts
    rng = random.Random(11)
    last, long = prose(rng, words=10), prose(rng, words=30)
    texts = [f"{prose(rng, words=20)}\n{last}\n{long}" for _ in range(3)]
    got = {r.doc_id: r.text for r in lines.remove_repeated_chunks(table(spark, texts)).collect()}
    assert got[0] == texts[0] and all(got[i].startswith(texts[i].split("\n")[0]) for i in (1, 2))


def test_batches_keep_every_row_within_budget_and_padding_is_least(spark):
    rng = random.Random(6)
    texts = [prose(rng, words=rng.choice([3, 5, 20, 21, 22, 90, 300])) for _ in range(400)] + [None, ""]
    rows = packing.pack(table(spark, texts), buckets=3, budget=250).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    batches = {}
    for r in rows:
        assert r.n_tokens == len((texts[r.doc_id] or "").split()) <= r.bucket_length
        batches.setdefault(r.batch_id, []).append(r)
    assert all(len(b) * b[0].bucket_length <= 250 or len(b) == 1 for b in batches.values())
    assert all(len({r.bucket_length for r in b}) == 1 and sorted(r.place for r in b) == list(range(len(b))) for b in batches.values())
    length, n = np.array([2, 3, 7, 8, 20]), np.array([5, 1, 4, 4, 1])
    padding = lambda ends: sum(k * (min(e for e in ends if e >= x) - x) for x, k in zip(length, n))
    ways = [(a, b, 20) for a in length[:-1] for b in length[:-1] if a < b]
    assert padding(packing.best_buckets(length, n, length * n, 3)) == min(map(padding, ways))


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(7)
    texts = [None, "", "The cat's naïve; it'll RUN 1234 km!!", "<|endoftext|>a <|startoftext|>", "ΟΔΟΣ Σ İ", "aaaaaaa bananana " * 9, "x" * 3000, "한국어 👩‍👩‍👧 ½"]
    texts += ["".join(rng.choices("etaoin shrdlu ETA'.,é0", k=200)) for _ in range(60)]
    known, library = bpe.load(path), Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(table(spark, texts), known), known).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_and_switching_texts(spark):
    rng = random.Random(8)
    lang = [rng.choice(["xa", "xb"]) for _ in range(200)]
    docs = table(spark, [prose(rng, x) for x in lang])
    labels = spark.createDataFrame([(i, x if i % 7 else None) for i, x in enumerate(lang[:150])], "doc_id long, lang string")
    model = language.train(docs, labels)
    got = {r.doc_id: r for r in language.label_words(docs, model).collect()}
    assert sum(got[i].lang_pred == lang[i] for i in range(150, 200)) >= 49
    mixed = table(spark, [prose(rng, "xa", 70) + " " + prose(rng, "xb", 90)])
    spans = [tuple(s) for s in language.label_words(mixed, model).first().spans]
    assert sum(n for _, n in spans) == 160
    assert abs(sum(n for x, n in spans if x == "xa") - 70) <= 5


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    texts, bad, toxic = [], [], []
    for i in range(400):
        t = prose(rng)
        bad.append(i % 4 == 0)
        toxic.append(i % 5 == 1)
        # "grumf" and its forms stand for insults.
        t = t.upper().replace(" ", "!! ") if bad[-1] else t
        texts.append(t + f" grumf{rng.choice(SYLLABLES['xa'])}" if toxic[-1] else t)
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(not bad[i]), int(toxic[i])) for i in range(300)] + [(5, None, None), (None, 1, 1)],
                                   "doc_id long, good int, toxic int")
    model = quality.train(docs, labels)
    assert {r.doc_id: r.score < 0.5 for r in quality.score(docs, model).collect()} == dict(enumerate(bad))
    assert {r.doc_id for r in quality.keep(docs, model, 0.5).collect()} == {i for i, b in enumerate(bad) if not b}
    chain = toxicity.train(docs, labels, {"rare": ["grumfta"]})
    found = {r.doc_id: r.toxic >= 0.5 for r in toxicity.score(docs, chain).collect()}
    assert found == dict(enumerate(toxic))
    assert toxicity.keep(docs, chain, 0.5).columns == docs.columns


def operators(spark, docs):
    labels = spark.createDataFrame([(5, 1, 0, "xa"), (8, 0, 1, "xb"), (99, 1, 1, "xa")], "doc_id long, good int, toxic int, lang string")
    known = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {
        "exact": exact.exact_duplicates(docs), "near": simhash.near_duplicates(docs), "lines": lines.remove_repeated_chunks(docs),
        "pack": packing.pack(docs), "bpe": bpe.decode(bpe.encode(docs, known), known),
        "language": language.label_words(docs, language.train(docs, labels)), "quality": quality.score(docs, quality.train(docs, labels)),
        "toxicity": toxicity.score(docs, toxicity.train(docs, labels, {"a": ["b"]})),
    }


def test_odd_rows_and_clashing_columns(spark, odd):
    n = odd.count()
    rows = {name: df.collect() for name, df in operators(spark, odd).items()}
    assert {name: len(r) for name, r in rows.items()} == dict.fromkeys(rows, n)
    languages = {r.doc_id: r.lang_pred for r in rows["language"]}
    assert [languages[i] for i in (0, 1, 2, 4)] == ["und"] * 4 and languages[3] != "und"
    assert {r.doc_id for r in rows["near"] if int(r.fingerprint, 16) == 0} == {0, 1, 2, 11}


def test_empty_tables(spark):
    none = table(spark, ["x"]).filter("doc_id < 0")
    assert all(df.count() == 0 for df in operators(spark, none).values())
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.nearest(vectors, vectors).count() == 0
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_rules.apply_rules(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
