"""From raw offer cards to typed listings.

conform -> reject malformed (quarantine) -> keep plausible -> dedup per portal
and day. All steps are native column expressions; the only shuffle is the
final dedup, which Spark plans as a partial (map-side) plus final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions import text
from flatscope.sources.tables import LISTING_FIELDS, Portal

RAW_CARD_FIELDS = ["title", "price_text", "location_text", "date_text", "area_text", "href"]

# Plausibility thresholds of the scraper: unit price and floor area must both
# be strictly above these (there is no upper bound).
MIN_UNIT_PRICE = 1000.0
MIN_M2 = 15.0

# Reasons for rejecting a card, checked in this order.
REASONS = ["missing_field", "bad_link", "bad_price", "bad_area", "zero_area"]

SUCCESS = "success"


def successful_runs(crawl_runs: DataFrame) -> DataFrame:
    """(crawl_id, run_date) of crawls that ended in success; status compared ignoring case and white space."""
    status = F.lower(text.ustrip(F.col("status")))
    return crawl_runs.filter(status == SUCCESS).select("crawl_id", "run_date")


def cards_of_successful_crawls(cards: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Cards whose crawl succeeded, with that crawl's run_date.

    crawl_runs has one row per crawl_id, so the join never multiplies cards.
    Spark broadcasts the run table when its measured size is under the
    broadcast threshold and shuffles both sides otherwise.
    """
    return cards.join(successful_runs(crawl_runs), "crawl_id", "inner")


def _base_url(portals: dict[str, Portal], source: str) -> Column:
    portal = portals.get(source)
    return F.lit(portal.base_url if portal else None).cast("string")


def conform_cards(cards: DataFrame, portals: dict[str, Portal], keep_raw: bool = False) -> DataFrame:
    """Apply each portal's cleaning rules and project the common listing columns.

    'olx': combined location-and-date text split at the first hyphen, the
    first portal's price and area rules, relative links made absolute.
    'ot': reduced-price rule, two-character-unit area rule, links unchanged.
    Every text is stripped of surrounding Unicode white space first. Other
    sources give null listing fields. Nulls are kept; ``reject_malformed``
    decides. With ``keep_raw`` the stripped card texts are kept in a ``raw``
    struct for quarantine. Columns other than the card texts pass through.
    """
    # Strip every text once, in its own projection, so the rules below read
    # the stripped columns instead of re-evaluating the strip per rule.
    passthrough = [c for c in cards.columns if c not in RAW_CARD_FIELDS and c != "source"]
    stripped = cards.select(*passthrough, "source",
                            *[text.ustrip(F.col(c)).alias(c) for c in RAW_CARD_FIELDS])
    src = F.col("source")
    is_olx = src == "olx"
    is_ot = src == "ot"
    s = {c: F.col(c) for c in RAW_CARD_FIELDS}
    staged = stripped.select(
        "*",
        F.when(is_olx, text.split_location_head(s["location_text"], strip=False)).alias("__olx_head"),
        F.when(is_olx, text.split_date_part(s["location_text"], strip=False)).alias("__olx_date"),
        text.price_deletions(s["price_text"], strip=False).alias("__price"),
    )

    price = F.when(is_olx, text.to_number(F.col("__price"))).when(is_ot, text.reduced_price(F.col("__price")))
    m2 = (F.when(is_olx, text.clean_olx_area(s["area_text"], strip=False))
          .when(is_ot, text.clean_ot_area(s["area_text"], strip=False)))
    location = text.normalize_location(
        F.when(is_olx, F.col("__olx_head")).when(is_ot, s["location_text"]))
    date_text = F.when(is_olx, F.col("__olx_date")).when(is_ot, s["date_text"])
    url = (F.when(is_olx, text.absolutize_url(src, s["href"], _base_url(portals, "olx")))
           .when(is_ot, s["href"]))
    title = F.when(is_olx | is_ot, s["title"])

    out = staged.select(
        *passthrough,
        src.alias("source"),
        location.alias("location"),
        price.alias("price"),
        m2.alias("m2"),
        date_text.alias("date_text"),
        title.alias("title"),
        url.alias("url"),
        *([F.struct(*[s[c] for c in RAW_CARD_FIELDS]).alias("raw")] if keep_raw else []),
    )
    return out.withColumn("price_per_m2", text.unit_price(F.col("price"), F.col("m2")))


def reject_reason() -> Column:
    """The first reason that rejects a conformed card, or null for a well-formed one.

    An empty title is not a reason; a missing element is. Must run on rows of
    ``conform_cards(..., keep_raw=True)``.
    """
    r = F.col("raw")
    missing = (
        r["title"].isNull() | r["price_text"].isNull() | r["location_text"].isNull()
        | r["area_text"].isNull() | ((F.col("source") == "ot") & r["date_text"].isNull())
    )
    return (
        F.when(missing, F.lit("missing_field"))
        .when(r["href"].isNull() | (r["href"] == ""), F.lit("bad_link"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("m2").isNull(), F.lit("bad_area"))
        .when(F.col("m2") == 0, F.lit("zero_area"))
    )


def with_reject_reason(conformed: DataFrame) -> DataFrame:
    return conformed.withColumn("reason", reject_reason())


def reject_malformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed cards into (well-formed rows, rejects with raw card text and reason)."""
    reasoned = with_reject_reason(conformed)
    valid = reasoned.filter(F.col("reason").isNull()).drop("reason", "raw")
    rejects = reasoned.filter(F.col("reason").isNotNull()).select(
        *[c for c in reasoned.columns if c not in ("raw", "reason", *LISTING_FIELDS)],
        *[F.col("raw")[c].alias(c) for c in RAW_CARD_FIELDS],
        "reason",
    )
    return valid, rejects


def misread_card_numbers(conformed: DataFrame) -> DataFrame:
    """Cards whose cleaned price or area isn't the number that the card states.

    A card's price is the last number of its price text, since a reduced price
    follows the old one; its area is the first number of its area text. Both
    are null for a text without numbers. ``conformed`` comes from
    ``conform_cards(..., keep_raw=True)``.
    """
    prices, areas = (text.stated_numbers(F.col("raw")[c]) for c in ("price_text", "area_text"))
    return (conformed.select("card_id", "source", F.try_element_at(prices, F.lit(-1)).alias("stated_price"), F.col("price").alias("read_price"),
                             F.try_element_at(areas, F.lit(1)).alias("stated_m2"), F.col("m2").alias("read_m2"))
            .filter("NOT (stated_price <=> read_price AND stated_m2 <=> read_m2)"))


def plausible(min_unit_price: float = MIN_UNIT_PRICE, min_m2: float = MIN_M2) -> Column:
    return (F.col("price_per_m2") > min_unit_price) & (F.col("m2") > min_m2)


def filter_plausible(df: DataFrame, min_unit_price: float = MIN_UNIT_PRICE, min_m2: float = MIN_M2) -> DataFrame:
    """Keep rows whose unit price and area are both strictly above the thresholds."""
    return df.filter(plausible(min_unit_price, min_m2))


def plausible_cards(counted: DataFrame, portals: dict[str, Portal]) -> DataFrame:
    """Cards of successful crawls as typed rows, without malformed and implausible ones; other columns are kept."""
    valid, _ = reject_malformed(conform_cards(counted, portals, keep_raw=True))
    return filter_plausible(valid)


LISTING_KEY = ["source", "run_date", *LISTING_FIELDS]


def dedup_listings(listings: DataFrame) -> DataFrame:
    """Collapse rows of one portal and day equal in all seven listing fields (null equals null).

    Nothing merges across portals or days. Idempotent. Planned as a partial
    aggregate before the shuffle, so repeated rows collapse map-side.
    """
    return listings.select(*LISTING_KEY).dropDuplicates(LISTING_KEY)


def union_sources(frames: dict[str, DataFrame], enabled: dict[str, bool] | None = None,
                  schema: str | None = None) -> DataFrame:
    """UNION ALL of the portals' listing frames (by column name), each portal switchable.

    A portal switched off, or missing from ``frames``, contributes nothing;
    with none left the result is an empty frame of ``schema``. No dedup across
    portals: a flat listed on both stays twice.
    """
    kept = [df for source, df in frames.items() if df is not None and (enabled or {}).get(source, True)]
    if not kept:
        if schema is None:
            raise ValueError("no portal left and no schema for the empty result")
        from pyspark.sql import SparkSession

        return SparkSession.active().createDataFrame([], schema)
    out = kept[0]
    for df in kept[1:]:
        out = out.unionByName(df)
    return out


def listing_columns(df: DataFrame) -> DataFrame:
    """The typed listing columns in their published order."""
    return df.select("source", "run_date", "location", "price", "m2", "price_per_m2",
                     "date_text", "title", "url")


# Expected-result SQL (DuckDB, over the stored tables as views) of the card
# jobs, used to test them. The cleaning rules are written again in SQL, with
# DuckDB's regular expressions, from their descriptions in this module.

# Unicode white space as Python's str.isspace() sees it.
_WS_SQL = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_SQL = rf"^{_WS_SQL}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS_SQL}*$"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _num_sql(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{_NUMBER_SQL}', 1) AS DOUBLE)"


def _left_sql(x: str, n: str) -> str:
    return f"(CASE WHEN ({n}) <= 0 THEN '' ELSE left({x}, {n}) END)"


def _head_sql(x: str) -> str:
    i = f"instr({x}, '-')"
    return _left_sql(x, f"CASE WHEN {i} >= 2 THEN {i} - 2 ELSE length({x}) + {i} - 2 END")


def _normalize_sql(t: str) -> str:
    s = f"trim(regexp_replace({t}, '{_WS_SQL}+', ' ', 'g'))"
    c = f"instr({s}, ',')"
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN length({s}) <= 6 THEN {s} || ' (region not specified)' "
            f"WHEN substring({s}, 7, 1) = ',' THEN {s} "
            f"WHEN {c} > 0 THEN left({s}, 6) || ',' || (CASE WHEN {c} > 7 THEN substring({s}, 7, {c} - 7) ELSE '' END) "
            f"ELSE left({s}, 6) || ',' || substring({s}, 7) END)")


_Y_SQL = "replace(replace(replace(replace(price_s, ' ', ''), ',', '.'), 'zł', ''), 'donegocjacji', '')"

# One row per card_id with stripped texts and every cleaned field.
CLEANED_CARDS_SQL = f"""
cards_once AS (SELECT DISTINCT * FROM offer_cards),
stripped AS (
  SELECT card_id, source, crawl_id,
         {_strip_sql('title')} AS title_s, {_strip_sql('price_text')} AS price_s,
         {_strip_sql('location_text')} AS loc_s, {_strip_sql('date_text')} AS date_s,
         {_strip_sql('area_text')} AS area_s, {_strip_sql('href')} AS href_s,
         title, price_text, location_text, date_text, area_text, href
  FROM cards_once),
stepped AS (
  SELECT *, {_Y_SQL} AS y, instr(area_s, '-') AS area_i, {_head_sql('loc_s')} AS olx_head,
         substring(loc_s, instr(loc_s, '-') + 1) AS olx_date
  FROM stripped),
cleaned AS (
  SELECT *,
    {_num_sql('y')} AS olx_price,
    CASE WHEN y = 'Zapytajocenę' THEN NULL
         WHEN contains(y, 'Nowacena') THEN TRY_CAST(regexp_extract(y, '([0-9]+)$', 1) AS DOUBLE)
         ELSE {_num_sql('y')} END AS ot_price,
    CASE WHEN area_s IS NULL THEN NULL
         WHEN area_i = 0 THEN TRY_CAST(regexp_extract(area_s, '[0-9]+', 0) AS DOUBLE)
         ELSE {_num_sql("array_to_string(regexp_extract_all(" + _head_sql('area_s') + ", '[0-9]+'), '.')")} END
      AS olx_m2,
    {_num_sql(_left_sql('area_s', 'length(area_s) - 2'))} AS ot_m2
  FROM stepped),
conformed AS (
  SELECT card_id, source, crawl_id, title, price_text, location_text, date_text, area_text, href,
    CASE source WHEN 'olx' THEN {_normalize_sql('olx_head')} WHEN 'ot' THEN {_normalize_sql('loc_s')} END AS location,
    CASE source WHEN 'olx' THEN olx_price WHEN 'ot' THEN ot_price END AS price,
    CASE source WHEN 'olx' THEN olx_m2 WHEN 'ot' THEN ot_m2 END AS m2,
    CASE source WHEN 'olx' THEN olx_date WHEN 'ot' THEN date_s END AS date_text_c,
    CASE WHEN source IN ('olx', 'ot') THEN title_s END AS title_c,
    CASE source WHEN 'olx' THEN (CASE WHEN starts_with(href_s, '/d/')
                                      THEN (SELECT base_url FROM portals WHERE source = 'olx') || href_s
                                      ELSE href_s END)
                WHEN 'ot' THEN href_s END AS url
  FROM cleaned),
reasoned AS (
  SELECT *, CASE WHEN m2 = 0 THEN NULL ELSE price / m2 END AS price_per_m2,
    CASE WHEN title IS NULL OR price_text IS NULL OR location_text IS NULL OR area_text IS NULL
              OR (source = 'ot' AND date_text IS NULL) THEN 'missing_field'
         WHEN href IS NULL OR {_strip_sql('href')} = '' THEN 'bad_link'
         WHEN price IS NULL THEN 'bad_price'
         WHEN m2 IS NULL THEN 'bad_area'
         WHEN m2 = 0 THEN 'zero_area' END AS reason
  FROM conformed)"""

CLEAN_PRICES_SQL = f"WITH {CLEANED_CARDS_SQL} SELECT card_id, price_text, olx_price AS price FROM cleaned"

RESOLVE_REDUCED_PRICES_SQL = (f"WITH {CLEANED_CARDS_SQL} SELECT card_id, price_text, ot_price AS price "
                              "FROM cleaned WHERE source = 'ot'")

CLEAN_OLX_AREAS_SQL = (f"WITH {CLEANED_CARDS_SQL} SELECT card_id, area_text, olx_m2 AS m2 "
                       "FROM cleaned WHERE source = 'olx'")

CLEAN_OT_AREAS_SQL = (f"WITH {CLEANED_CARDS_SQL} SELECT card_id, area_text, ot_m2 AS m2 "
                      "FROM cleaned WHERE source = 'ot'")

SPLIT_LOCATION_DATE_SQL = (f"WITH {CLEANED_CARDS_SQL} SELECT card_id, olx_head AS location_head, "
                           "olx_date AS date_part FROM cleaned WHERE source = 'olx'")

NORMALIZE_LOCATIONS_SQL = f"WITH {CLEANED_CARDS_SQL} SELECT card_id, location FROM conformed"

ABSOLUTIZE_URLS_SQL = f"""WITH cards_once AS (SELECT DISTINCT card_id, source, href FROM offer_cards)
SELECT card_id, CASE WHEN source = 'olx' AND starts_with(href, '/d/')
                     THEN (SELECT base_url FROM portals WHERE source = 'olx') || href ELSE href END AS url
FROM cards_once"""

_CONFORMED_COLUMNS_SQL = ("card_id, source, location, price, m2, price_per_m2, date_text_c AS date_text, "
                          "title_c AS title, url")

CONFORM_CARDS_SQL = f"WITH {CLEANED_CARDS_SQL} SELECT {_CONFORMED_COLUMNS_SQL} FROM reasoned"

REJECT_MALFORMED_SQL = f"WITH {CLEANED_CARDS_SQL} SELECT card_id, source, reason FROM reasoned"

FILTER_PLAUSIBLE_SQL = (f"WITH {CLEANED_CARDS_SQL} SELECT {_CONFORMED_COLUMNS_SQL} FROM reasoned "
                        "WHERE reason IS NULL AND price_per_m2 > 1000 AND m2 > 15")

COUNTED_SQL = f"""{CLEANED_CARDS_SQL},
runs AS (SELECT crawl_id, run_date FROM crawl_runs WHERE lower({_strip_sql('status')}) = 'success'),
counted AS (SELECT r.*, runs.run_date FROM reasoned r JOIN runs USING (crawl_id)),
staged AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
                 WHEN NOT (price_per_m2 > 1000 AND m2 > 15) THEN 'implausible' ELSE 'plausible' END AS stage
  FROM counted)"""

CARDS_TO_LISTINGS_SQL = f"""WITH {COUNTED_SQL}
SELECT DISTINCT source, run_date, location, price, m2, price_per_m2, date_text_c AS date_text,
       title_c AS title, url
FROM staged WHERE stage = 'plausible'"""

CARD_FUNNEL_COUNTS_SQL = f"""WITH {COUNTED_SQL},
per_listing AS (
  SELECT source, run_date, stage, count(*) AS n
  FROM staged GROUP BY source, run_date, location, price, m2, price_per_m2, date_text_c, title_c, url, stage)
SELECT source, run_date, sum(n)::BIGINT AS cards,
       sum(n) FILTER (WHERE stage = 'rejected')::BIGINT AS rejected,
       sum(n) FILTER (WHERE stage = 'implausible')::BIGINT AS implausible,
       sum(n - 1) FILTER (WHERE stage = 'plausible')::BIGINT AS duplicates,
       count(*) FILTER (WHERE stage = 'plausible')::BIGINT AS listings
FROM per_listing GROUP BY source, run_date"""

REJECT_REASON_SUMMARY_SQL = f"""WITH {COUNTED_SQL},
per_day AS (SELECT source, run_date, count(*) AS total FROM staged GROUP BY 1, 2)
SELECT s.source, s.run_date, s.reason, count(*) AS rejected, count(*) / max(p.total) AS share
FROM staged s JOIN per_day p USING (source, run_date)
WHERE s.reason IS NOT NULL GROUP BY s.source, s.run_date, s.reason"""

LOCATION_NORMALIZATION_AUDIT_SQL = f"""WITH {CLEANED_CARDS_SQL},
raw AS (
  SELECT source, trim(regexp_replace(CASE source WHEN 'olx' THEN olx_head WHEN 'ot' THEN loc_s END,
                                     '{_WS_SQL}+', ' ', 'g')) AS raw_location
  FROM stepped WHERE location_text IS NOT NULL AND source IN ('olx', 'ot'))
SELECT source, raw_location, {_normalize_sql('raw_location')} AS location, count(*) AS cards,
       ends_with({_normalize_sql('raw_location')}, ' (region not specified)') AS unspecified
FROM raw GROUP BY source, raw_location"""


def _stated_sql(x: str, place: int) -> str:
    """SQL for a number that text ``x`` states; a mark keeps runs of over three digits from counting as thousands."""
    marked = rf"regexp_replace({x}, '({_WS_SQL})([0-9]{{4,}})', '\1_\2', 'g')"
    found = rf"regexp_extract_all({marked}, '(?:[0-9]{{1,3}}(?:{_WS_SQL}[0-9]{{3}})+|[0-9]+)(?:[.,][0-9]+)?')[{place}]"
    return f"CAST(replace(regexp_replace({found}, '{_WS_SQL}', '', 'g'), ',', '.') AS DOUBLE)"


MISREAD_CARD_NUMBERS_SQL = f"""WITH {CLEANED_CARDS_SQL},
both_ways AS (
  SELECT card_id, source, {_stated_sql('price_text', -1)} AS stated_price, price AS read_price,
         {_stated_sql('area_text', 1)} AS stated_m2, m2 AS read_m2
  FROM reasoned WHERE source IN ('olx', 'ot'))
SELECT * FROM both_ways
WHERE stated_price IS DISTINCT FROM read_price OR stated_m2 IS DISTINCT FROM read_m2"""
