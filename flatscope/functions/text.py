"""Text-cleaning rules of the portals as native Spark column expressions.

Each function maps Column -> Column and stays inside whole-stage codegen: no
Python runs per row. A value that cannot be parsed becomes null rather than
failing the job, so one odd card never stops a run (ANSI casts are avoided
with ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WS_RUN_PATTERN = rf"(?U){_WS}+"

# A decimal literal as the cleaning rules accept it: optional sign, ASCII
# digits with an optional '.' fraction, optional exponent, and surrounding
# white space. nan, inf, '_' separators and non-ASCII digits are not numbers.
_NUMBER_PATTERN = (
    rf"(?U)\A{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*\z"
)

# A number as people write it: digits, thousands set off by single white-space
# characters, and a decimal part behind a comma or a point.
_STATED_PATTERN = rf"(?U)(?:[0-9]{{1,3}}(?:{_WS}[0-9]{{3}}(?![0-9]))+|[0-9]+)(?:[.,][0-9]+)?"

# Literal texts the portals print: the price unit, the "negotiable" note and
# "ask for price" once spaces are removed, and the "new price" marker.
CURRENCY = "zł"
NEGOTIABLE = "donegocjacji"
ASK_FOR_PRICE = "Zapytajocenę"
NEW_PRICE = "Nowacena"
REGION_NOT_SPECIFIED = " (region not specified)"

# Date words of the portals, in lower case.
REFRESHED = "odświeżono dnia "
TODAY = "dzisiaj|dziś"
YESTERDAY = "wczoraj"
MONTHS = ["stycznia", "lutego", "marca", "kwietnia", "maja", "czerwca", "lipca", "sierpnia",
          "września", "października", "listopada", "grudnia"]

# The city name length the location rule assumes.
CITY_LENGTH = 6


def _lit(value) -> Column:
    return F.lit(value)


def ustrip(x: Column) -> Column:
    """Remove surrounding Unicode white space (Spark's trim removes only ASCII spaces)."""
    return F.btrim(x, _lit(_WS_CHARACTERS))


def collapse_ws(x: Column) -> Column:
    """Every run of Unicode white space becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(x, _WS_RUN_PATTERN, " "))


def remove_ws(x: Column) -> Column:
    """The text without any Unicode white space."""
    return F.regexp_replace(x, _WS_RUN_PATTERN, "")


def to_number(x: Column) -> Column:
    """A strict decimal literal to double; anything else gives null."""
    return F.regexp_extract(x, _NUMBER_PATTERN, 1).try_cast("double")


def stated_numbers(x: Column) -> Column:
    """All numbers that a text states, from left to right, as an array of doubles."""
    found = F.regexp_extract_all(x, F.lit(_STATED_PATTERN), F.lit(0))
    return F.transform(found, lambda n: F.replace(remove_ws(n), F.lit(","), F.lit(".")).cast("double"))


def _maybe_strip(x: Column, strip: bool) -> Column:
    return ustrip(x) if strip else x


def price_deletions(price_text: Column, strip: bool = True) -> Column:
    """The price rule's text steps, in order: strip, drop ASCII spaces, ',' -> '.', drop 'zł' and the negotiable note."""
    y = _maybe_strip(price_text, strip)
    y = F.replace(y, _lit(" "), _lit(""))
    y = F.replace(y, _lit(","), _lit("."))
    y = F.replace(y, _lit(CURRENCY), _lit(""))
    return F.replace(y, _lit(NEGOTIABLE), _lit(""))


def clean_price(price_text: Column, strip: bool = True) -> Column:
    """First portal's price: the cleaned text read as a decimal number."""
    return to_number(price_deletions(price_text, strip))


def resolve_reduced_price(price_text: Column, strip: bool = True) -> Column:
    """Second portal's price: ``reduced_price`` of the cleaned text."""
    return reduced_price(price_deletions(price_text, strip))


def reduced_price(y: Column) -> Column:
    """Second portal's price from a text that ``price_deletions`` has cleaned.

    'ask for price' has no price; a text with the 'new price' marker keeps only
    its trailing run of digits (null when it does not end in a digit);
    anything else follows the first portal's rule.
    """
    trailing = F.regexp_extract(y, r"([0-9]+)\z", 1).try_cast("double")
    return (
        F.when(y == _lit(ASK_FOR_PRICE), F.lit(None).cast("double"))
        .when(y.contains(NEW_PRICE), trailing)
        .otherwise(to_number(y))
    )


def _hyphen_head(x: Column) -> Column:
    """Text before the first '-' minus the character just before it.

    With the hyphen first, the text loses its last character; without a
    hyphen, its last two.
    """
    i = F.instr(x, "-")
    return F.left(x, F.when(i >= 2, i - 2).otherwise(F.length(x) + i - 2))


def clean_olx_area(area_text: Column, strip: bool = True) -> Column:
    """First portal's area in square metres.

    Without a '-', the first run of ASCII digits. With one, the digit runs of
    the text before the hyphen (less the character before it) joined by '.'.
    """
    x = _maybe_strip(area_text, strip)
    first_run = F.regexp_extract(x, "[0-9]+", 0).try_cast("double")
    joined = F.array_join(F.regexp_extract_all(_hyphen_head(x), F.lit("[0-9]+"), 0), ".")
    return F.when(F.instr(x, "-") == 0, first_run).otherwise(to_number(joined))


def clean_ot_area(area_text: Column, strip: bool = True) -> Column:
    """Second portal's area: drop the last two characters (the unit) and read a number."""
    x = _maybe_strip(area_text, strip)
    return to_number(F.left(x, F.length(x) - 2))


def split_location_head(location_text: Column, strip: bool = True) -> Column:
    """First portal's location part: the text before the first '-', cut as the portal rule cuts it."""
    return _hyphen_head(_maybe_strip(location_text, strip))


def split_date_part(location_text: Column, strip: bool = True) -> Column:
    """First portal's date part: everything after the first '-' (the whole text if none), unstripped."""
    x = _maybe_strip(location_text, strip)
    return F.substring(x, F.instr(x, "-") + 1, 2**31 - 1)


def date_words(date_text: Column) -> Column:
    """What follows the last '-' of a date text (all of it if none), in lower case and with single spaces."""
    return F.lower(collapse_ws(F.substring_index(date_text, "-", -1)))


def posted_on(words: Column, run_date: Column) -> Column:
    """The date that ``date_words`` name, seen on ``run_date``; null for other words and impossible dates."""
    day = F.regexp_replace(words, rf"\A{REFRESHED}", "")
    time = r"( o [0-9]{2}:[0-9]{2})?\z"
    numeric = r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
    named = r"\A([0-9]{1,2}) (\S+) ([0-9]{4})\z"
    month = F.array_position(F.lit(MONTHS), F.regexp_extract(day, named, 2))

    def date(pattern: str, month: Column) -> Column:
        parts = F.regexp_extract(day, pattern, 3), month.cast("string"), F.regexp_extract(day, pattern, 1)
        return F.concat_ws("-", *parts).try_cast("date")

    return (F.when(day.rlike(rf"\A({TODAY}){time}"), run_date)
            .when(day.rlike(rf"\A{YESTERDAY}{time}"), F.date_sub(run_date, 1))
            .when(day.rlike(numeric), date(numeric, F.regexp_extract(day, numeric, 2)))
            .when(day.rlike(named), date(named, month)))


def normalize_location(text: Column, city_length: int | Column = CITY_LENGTH) -> Column:
    """Bring a location to 'City, district' assuming a city name of ``city_length`` characters.

    Short texts get the 'region not specified' suffix; a comma right after the
    city keeps the text; otherwise the city, a comma and the text up to the
    first comma. Other city names get mangled exactly as the rule does, and the
    rule is not idempotent.
    """
    n = city_length
    s = collapse_ws(text)
    comma = F.instr(s, ",")
    district = F.when(comma > n + 1, F.substring(s, n + 1, comma - n - 1)).otherwise(F.lit(""))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.length(s) <= n, F.concat(s, _lit(REGION_NOT_SPECIFIED)))
        .when(F.substring(s, n + 1, 1) == ",", s)
        .when(comma > 0, F.concat(F.left(s, F.lit(n)), _lit(","), district))
        .otherwise(F.concat(F.left(s, F.lit(n)), _lit(","), F.substring(s, n + 1, 2**31 - 1)))
    )


def absolutize_url(source: Column, href: Column, base_url: Column, rewrite_source: str = "olx") -> Column:
    """Prefix the portal host to a first-portal link starting '/d/'; other links pass unchanged."""
    return F.when(
        (source == rewrite_source) & href.startswith("/d/"), F.concat(base_url, href)
    ).otherwise(href)


def unit_price(price: Column, m2: Column) -> Column:
    """Price per square metre, unrounded; null for a missing value or zero area."""
    return F.try_divide(price, m2)
