"""Allow and block rules for hosts and paths, applied to URLs by a sort-merge range join.

A host is keyed by its labels from last to first, so a rule's host and all its
subdomains are one interval of keys, and the intervals of two rules are nested
or apart. URLs and rules are cut at the same sampled keys into ranges; each
range is sorted and swept once, with a stack of the rules open at the current key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\x01"  # closes every label of a key; sorts before all that hosts are made of
AFTER = "\U0010ffff"
KEY_LENGTH = 300
SAMPLES_PER_RANGE = 40


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), END), F.lit(END))


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple[str | None, str | None]]:
    """Rule and verdict for each URL of rows (key, host, path, rule verdict or None) in key order, rules first."""
    open_rules: list[tuple[str, str, dict[str, str]]] = []
    for key, host, path, verdict in rows:
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        if verdict is not None:
            if not open_rules or open_rules[-1][0] != key:
                open_rules.append((key, host, {}))
            paths = open_rules[-1][2]
            paths[path] = max(verdict, paths.get(path, verdict))  # "block" beats "allow"
            continue
        best: tuple[int, int, str, str] | None = None
        for _, rule_host, paths in open_rules:
            if host == rule_host or host.endswith("." + rule_host):
                fits = _longest_start(path, paths)
                if fits is not None:
                    found = (len(rule_host) + len(fits), len(rule_host), rule_host + fits, paths[fits])
                    best = found if best is None else max(best, found)
        yield (best[2], best[3]) if best else (None, None)


def _longest_start(path: str, paths: dict[str, str]) -> str | None:
    if len(paths) <= len(path):
        return max((p for p in paths if path.startswith(p)), key=len, default=None)
    return next((path[:n] for n in range(len(path), -1, -1) if path[:n] in paths), None)


def apply_rules(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    the URLs of its host and all subdomains whose path starts with the rule's;
    of several the one with the longest host and path together wins, then the
    longest host, then ``block``. Where none fits, the rule is null and the
    verdict is ``otherwise``. Null and malformed URLs have an empty host and
    path; rules with a null field are ignored. Other columns are not read.

    The sampled keys end in a hash of the page_id, so a host or URL with a
    large share of all rows is cut into several ranges. A rule is sent to each
    range that its interval touches: the ranges it starts in and those it
    spans, no more.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    urls = (pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("key", host_key(F.col("host")))
            .withColumn("place", F.concat(F.substring("key", 1, KEY_LENGTH), F.lit(END), F.hex(F.xxhash64("page_id", "path")))))
    # A fixed number of keys per range, chosen by hash: the same on every run.
    sample = sorted(r.place for r in urls.select("place", F.xxhash64("place").alias("h")).orderBy("h")
                    .limit(ranges * SAMPLES_PER_RANGE).collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf("int")
    def range_of(place):
        return place.map(lambda p: bisect_right(cuts, p)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_of(key):
        return key.map(lambda k: list(range(bisect_left(cuts, k[:KEY_LENGTH]), bisect_right(cuts, k[:KEY_LENGTH] + AFTER) + 1)))

    clean = (rules.select("host", "path", "verdict").dropna()
             .withColumn("host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
             .withColumn("key", host_key(F.col("host"))))
    id_type = pages.schema["page_id"].dataType
    both = urls.select(range_of("place").alias("range"), "key", F.lit(1).alias("kind"), "host", "path",
                       F.lit(None).cast("string").alias("verdict"), "page_id").unionByName(
        clean.select(F.explode(ranges_of("key")).alias("range"), "key", F.lit(0).alias("kind"), "host", "path",
                     "verdict", F.lit(None).cast(id_type).alias("page_id")))
    swept = both.repartitionById(len(cuts) + 1, "range").sortWithinPartitions("key", "kind")

    def sweep(batches):
        waiting: list[pa.RecordBatch] = []

        def rows():
            for batch in batches:
                waiting.append(batch)
                yield from zip(*(batch.column(c).to_pylist() for c in ("key", "host", "path", "verdict")))

        found = _sweep(rows())
        done: list[tuple] = []
        for answer in found:
            done.append(answer)
            if len(waiting) > 1:
                # All URLs of the earlier batches are answered; the last answer belongs to the newest batch.
                yield from _answered(waiting[:-1], done[:-1])
                del waiting[:-1]
                done = done[-1:]
        yield from _answered(waiting, done)

    def _answered(batches, answers):
        at = 0
        for batch in batches:
            urls_only = batch.filter(pa.compute.equal(batch.column("kind"), 1))
            part = answers[at:at + urls_only.num_rows]
            at += urls_only.num_rows
            yield pa.RecordBatch.from_arrays(
                [urls_only.column("page_id"), urls_only.column("host"), urls_only.column("path"),
                 pa.array([r for r, _ in part], pa.string()), pa.array([v or otherwise for _, v in part], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return swept.mapInArrow(sweep, f"page_id {id_type.simpleString()}, host string, path string, rule string, verdict string")


# Expected-result SQL (DuckDB) for a few fixed rules, used to test the join.
URL_RULES_SQL = """
WITH r(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                       ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
rest AS (SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
u AS (SELECT page_id, translate(regexp_extract(rest, '^([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM rest),
m AS (SELECT u.*, r.host || r.path AS rule, r.verdict,
             row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) AS n
      FROM u LEFT JOIN r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM m WHERE n = 1
"""
