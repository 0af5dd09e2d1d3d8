"""Hand-traced cases of the cleaning rules, including their odd results."""

import math

import pytest
from pyspark.sql import functions as F

from flatscope.functions import text

NBSP = "\u00a0"

PRICE_CASES = [
    ("599 000 zł", 599000.0),
    ("599 000 złdo negocjacji", 599000.0),
    ("599 000,50 zł", 599000.5),
    ("2 800 zł", 2800.0),
    ("599.000 zł", 599.0),
    (f"599{NBSP}000 zł", None),
    (f"599000{NBSP}zł", 599000.0),
    ("1.250.000 zł", None),
    ("Zamienię", None),
    ("12d", None),
    ("", None),
    ("nan", None),
    ("inf", None),
    ("1_000 zł", None),
    ("١٢ zł", None),
    (None, None),
]

REDUCED_CASES = [
    ("599 000 zł", 599000.0),
    ("Zapytaj o cenę", None),
    ("Nowa cena 599 000 zł", 599000.0),
    ("650 000 zł Nowa cena 599 000 zł", 599000.0),
    ("Nowa cena\n650 000 zł\n599 000 zł", 599000.0),
    ("Nowa cena 650 000 zł 599 000 zł", 650000599000.0),
    ("Nowa cena 599 000,50 zł", 50.0),
    ("599 000 zł Nowa cena", None),
    ("Nowa cena 12 000 zł/m²", None),
]

OLX_AREA_CASES = [
    ("48 m²", 48.0),
    ("48,5 m²", 48.0),
    ("48,5 m² - 12350.52 zł/m²", 48.5),
    ("48 m² - 12500 zł/m²", 48.0),
    ("48 m2 - 12500 zł/m2", 48.2),
    ("48,5 m2 - 12500 zł/m2", None),
    ("1 200 m² - 900 zł/m²", 1.2),
    ("48-50 m²", 4.0),
    ("-48 m²", 48.0),
    ("brak", None),
    (None, None),
]

OT_AREA_CASES = [
    ("48.5 m2", 48.5),
    ("48 m²", 48.0),
    ("48m2", 48.0),
    (f"48{NBSP}m²", 48.0),
    ("48,5 m²", None),
    ("485", 4.0),
    ("3", None),
    ("  48 m2\n", 48.0),
]

SPLIT_CASES = [
    ("Gdańsk, Oliwa - 12 maja 2025", "Gdańsk, Oliwa", " 12 maja 2025"),
    ("Gdańsk - Dzisiaj o 10:15", "Gdańsk", " Dzisiaj o 10:15"),
    ("Gdańsk, Zaspa-Młyniec - 12 maja 2025", "Gdańsk, Zasp", "Młyniec - 12 maja 2025"),
    ("Gdańsk, Ujeścisko - Łostowice - 3 maja 2025", "Gdańsk, Ujeścisko", " Łostowice - 3 maja 2025"),
    ("Gdańsk, Oliwa", "Gdańsk, Oli", "Gdańsk, Oliwa"),
    ("- wczoraj", "- wczora", " wczoraj"),
    (None, None, None),
]

NORMALIZE_CASES = [
    ("Gdańsk", "Gdańsk (region not specified)"),
    ("Sopot", "Sopot (region not specified)"),
    ("", " (region not specified)"),
    ("Gdańsk, Oliwa", "Gdańsk, Oliwa"),
    ("Gdańsk, Oliwa, ul. Polna", "Gdańsk, Oliwa, ul. Polna"),
    ("Gdańsk Oliwa", "Gdańsk, Oliwa"),
    (f" Gdańsk\n{NBSP} Oliwa, ul. Polna ", "Gdańsk, Oliwa"),
    ("Sopot, Dolny", "Sopot,,"),
    ("Pruszcz Gdański", "Pruszc,z Gdański"),
    ("Gdańsk (region not specified)", "Gdańsk, (region not specified)"),
    ("Wyrwin Oak, ul. Polna 3", "Wyrwin, Oak"),
    (None, None),
]


def _eval(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


def _same(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)


@pytest.mark.parametrize(
    "fn, cases",
    [
        (text.clean_price, PRICE_CASES),
        (text.resolve_reduced_price, REDUCED_CASES),
        (text.clean_olx_area, OLX_AREA_CASES),
        (text.clean_ot_area, OT_AREA_CASES),
    ],
    ids=["clean_price", "resolve_reduced_price", "clean_olx_area", "clean_ot_area"],
)
def test_number_rules(spark, fn, cases):
    got = _eval(spark, fn, [c[0] for c in cases])
    for (raw, want), have in zip(cases, got):
        assert _same(have, want), (raw, want, have)


def test_split_location_date(spark):
    heads = _eval(spark, text.split_location_head, [c[0] for c in SPLIT_CASES])
    dates = _eval(spark, text.split_date_part, [c[0] for c in SPLIT_CASES])
    for (raw, head, date), h, d in zip(SPLIT_CASES, heads, dates):
        assert (h, d) == (head, date), raw


def test_normalize_locations(spark):
    got = _eval(spark, text.normalize_location, [c[0] for c in NORMALIZE_CASES])
    for (raw, want), have in zip(NORMALIZE_CASES, got):
        assert have == want, raw


def test_absolutize(spark):
    df = spark.createDataFrame(
        [("olx", "/d/oferta/x.html"), ("olx", "https://example.com/x"), ("olx", "/oferta/x.html"),
         ("ot", "/d/oferta/x.html"), ("olx", None), ("olx", ""), ("olx", "/D/x")],
        "source string, href string",
    )
    got = [r[0] for r in df.select(
        text.absolutize_url(F.col("source"), F.col("href"), F.lit("https://host.example"))
    ).collect()]
    assert got == ["https://host.example/d/oferta/x.html", "https://example.com/x", "/oferta/x.html",
                   "/d/oferta/x.html", None, "", "/D/x"]


def test_unit_price_never_fails(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, None), (10.0, 4.0)], "p double, a double")
    got = [r[0] for r in df.select(text.unit_price(F.col("p"), F.col("a"))).collect()]
    assert got == [None, None, None, 2.5]
