"""Page archives that read back unchanged, and pages grouped by markup, on pages made up for the tests."""

import datetime as dt
import glob
import random
from collections import Counter
from itertools import combinations

from flatscope.functions import html
from flatscope.operators.templates import page_template_groups
from flatscope.sinks.page_archive import read_page_archive, write_page_archive

AT = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)
SCHEMA = "source string, crawl_id string, page_no int, url string, fetched_at timestamp, http_status int, html string"


def _pages(spark, texts, urls=("https://a.example/?page=1",)):
    return spark.createDataFrame([("olx", "c 1", i, urls[i % len(urls)], AT + dt.timedelta(days=i % 300, microseconds=i), 200 + i % 2, text)
                                  for i, text in enumerate(texts)], SCHEMA)


def test_archived_pages_come_back_unchanged(spark, scratch):
    texts = ["", " ", "\r\n\r\n", "\n\rx\r\n", " żółć 😀 \t", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
             "HTTP/1.1 200 \r\n\r\n", "\0", "x" * 300_000]
    pages = _pages(spark, texts * 3, ["https://a.example/?q=a%20b+c", "https://a.example/ł ó\r\nX: y", ""])
    write_page_archive(pages.repartition(2), f"{scratch}/pages", pages_per_file=5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Times are the same moments in a zone whose clocks change.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
        write_page_archive(pages, f"{scratch}/again")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for name in ("pages", "again"):
        back = read_page_archive(spark, f"{scratch}/{name}")
        assert back.schema == pages.schema
        assert Counter(back.collect()) == Counter(pages.collect())
    assert len(glob.glob(f"{scratch}/pages/part-*")) >= 6


def test_records_follow_the_format(spark, scratch):
    write_page_archive(_pages(spark, ["<p>ł</p>"]), f"{scratch}/one")
    [file] = [f for f in glob.glob(f"{scratch}/one/part-*") if open(f, "rb").read(1)]
    head, http, body = open(file, "rb").read().removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\n") and body == "<p>ł</p>".encode()
    assert fields[b"WARC-Type"] == b"response" and fields[b"WARC-Date"] == b"2026-05-05T00:00:00Z"
    assert fields[b"WARC-Target-URI"] == b"https://a.example/?page=1"
    assert int(fields[b"Content-Length"]) == len(http) + 4 + len(body)
    assert http.endswith(b"Content-Length: %d" % len(body))


def test_marks_come_from_markup_only():
    page = '<DIV class="a  B a"><br class=c><!-- <i> --><script>"<b class=x>"</script></DIV>text'
    assert html.marks(page) == ["br", "br c", "div", "div B", "div a", "script"]
    assert html.marks("") == html.marks("only text") == []


def test_groups_equal_a_comparison_of_all_pages(spark):
    rng = random.Random(8)
    texts = ["", "no markup", None]
    for layout in range(6):
        classes = [f"k{layout}-{i}" for i in range(40)]
        for _ in range(25):
            kept = rng.sample(classes, rng.randrange(34, 41))
            texts.append("".join(f'<p class="{c}">{rng.random()}</p>' for c in kept))
    marks = [set(html.marks(t or "")) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(marks[i] & marks[j]) >= 0.8 * len(marks[i] | marks[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    got = {r.page_no: r for r in page_template_groups(_pages(spark, texts)).collect()}
    assert len(got) == len(texts)
    pairs = list(combinations(range(len(texts)), 2))
    together = {p for p in pairs if got[p[0]].template_id == got[p[1]].template_id}
    alike = {p for p in pairs if group[p[0]] == group[p[1]]}
    assert together <= alike and len(together) >= 0.9 * len(alike)
    for r in got.values():
        assert r.template_since == min(x.fetched_at for x in got.values() if x.template_id == r.template_id)
    assert page_template_groups(_pages(spark, texts).limit(0)).count() == 0
