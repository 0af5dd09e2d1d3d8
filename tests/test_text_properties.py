"""The Spark cleaning expressions against plain-Python statements of the same rules, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatscope.functions import text

NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")


def py_num(x):
    m = NUMBER.fullmatch(x)
    return float(m.group(1)) if m else None


def py_price_y(x):
    return x.strip().replace(" ", "").replace(",", ".").replace("zł", "").replace("donegocjacji", "")


def py_clean_price(x):
    return py_num(py_price_y(x))


def py_reduced_price(x):
    y = py_price_y(x)
    if y == "Zapytajocenę":
        return None
    if "Nowacena" in y:
        m = re.search(r"([0-9]+)\Z", y)
        return float(m.group(1)) if m else None
    return py_num(y)


def py_olx_area(x):
    x = x.strip()
    if "-" not in x:
        m = re.search(r"[0-9]+", x)
        return float(m.group()) if m else None
    i = x.find("-")
    head = x[:-1] if i == 0 else x[: i - 1]
    return py_num(".".join(re.findall(r"[0-9]+", head)))


def py_ot_area(x):
    return py_num(x.strip()[:-2])


def py_head(x):
    x = x.strip()
    i = x.find("-")
    return x[: i - 1] if i >= 1 else (x[:-1] if i == 0 else x[:-2])


def py_date(x):
    x = x.strip()
    return x[x.find("-") + 1:]


def py_normalize(t, n=6):
    s = re.sub(r"\s+", " ", t).strip()
    if len(s) <= n:
        return s + " (region not specified)"
    if s[n] == ",":
        return s
    if "," in s:
        return s[:n] + "," + s[n:s.index(",")]
    return s[:n] + "," + s[n:]


# Characters the portals print, plus the odd ones: Unicode spaces, separators, other digits.
ALPHABET = list("0123456789 ,.-+eEzł²m2NowacenZpyjęoWrbk_") + [
    "\u00a0", "\n", "\t", "\x1c", "\u2003", "\u3000", "\u0661", "\u200b"]
FRAGMENTS = ["zł", "do negocjacji", "Nowa cena", "Zapytaj o cenę", " m²", " m2", " - ", "zł/m²", "Wyrwin, ",
             "Oak", "1 200", "48,5", "nan", "inf", "1e3"]
piece = st.one_of(st.sampled_from(ALPHABET), st.sampled_from(FRAGMENTS))
texts = st.lists(piece, max_size=12).map("".join)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return a == b or (math.isinf(a) and math.isinf(b) and a == b)
    return a == b


RULES = [
    (text.clean_price, py_clean_price),
    (text.resolve_reduced_price, py_reduced_price),
    (text.clean_olx_area, py_olx_area),
    (text.clean_ot_area, py_ot_area),
    (text.split_location_head, py_head),
    (text.split_date_part, py_date),
    (text.normalize_location, py_normalize),
]


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=150, max_size=150))
def test_rules_match_python_statements(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    cols = [fn(F.col("x")).alias(f"r{k}") for k, (fn, _) in enumerate(RULES)]
    got = df.select("i", *cols).orderBy("i").collect()
    for row, value in zip(got, values):
        for k, (_, py) in enumerate(RULES):
            want = py(value)
            assert _same(row[f"r{k}"], want), (RULES[k][1].__name__, repr(value), row[f"r{k}"], want)
