"""Code maps and rounding checked against plain-Python versions of the rules."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from riskatlas import rules
from riskatlas.functions import codes

# Made-up odd labels: padding, case, other languages, totals and NULL.
SEX_TEXTS = ["Male", "FEMALE ", " Males", "females", "Total", "both", "Männlich", "male", "", None,
             "Both sexes", "MALE", "Weiblich", "fEmAlE"]
AGE_TEXTS = ["15-19 years", " 45-49 years ", "<1 year", "90 years and over", "Total", None, "0-4 years",
             "70-74", "5-9 years", "abc-1", "85+ years", "50-54 years", "007-9"]
AGE_IDS = ["1", "01", " 8", "8", "17", "18", "21", "22", "25", "26", "x", "", None, "4", "2"]


def py_sex(text):
    if text is None:
        return None
    u = text.upper()
    return "F" if "FEMALE" in u else "M" if "MALE" in u else "B"


def py_range(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]+)-[0-9]+", text.strip().upper())
    if not m:
        return None
    a = int(m.group(1))
    return "0-14" if a < 15 else "15-49" if a < 50 else "50-69" if a < 70 else "70+"


def py_id_range(text):
    try:
        n = int(text.strip())
    except (AttributeError, ValueError):
        return None
    for lo, hi, band in rules.AGE_ID_RANGES:
        if lo <= n <= hi:
            return band
    return None


def test_text_maps_match_python(spark):
    df = spark.createDataFrame([(s,) for s in SEX_TEXTS], "v string")
    got = [r.c for r in df.select(codes.sex_from_text("v").alias("c")).collect()]
    assert got == [py_sex(s) for s in SEX_TEXTS]
    df = spark.createDataFrame([(s,) for s in AGE_TEXTS], "v string")
    got = [r.c for r in df.select(codes.age_from_range_text("v").alias("c")).collect()]
    assert got == [py_range(s) for s in AGE_TEXTS]
    df = spark.createDataFrame([(s,) for s in AGE_IDS], "v string")
    got = [r.c for r in df.select(codes.age_from_id_range("v").alias("c")).collect()]
    assert got == [py_id_range(s) for s in AGE_IDS]


def test_exact_code_maps(spark):
    ids = ["1", "2", "3", "4", " 2", "01", None, "23", "25", "22", "14", "8"]
    df = spark.createDataFrame([(s,) for s in ids], "v string")
    out = df.select(codes.sex_from_code("v").alias("s"), codes.age_from_code("v").alias("a")).collect()
    assert [r.s for r in out] == [rules.CODED_SEX.get(s) for s in ids]
    assert [r.a for r in out] == [rules.CODED_AGE.get(s) for s in ids]
    labels = ["all Ages", "ALL AGES", "15-49 years", " 15-49 years", "85+ years", "<5 years", None]
    df = spark.createDataFrame([(s,) for s in labels], "v string")
    got = [r.a for r in df.select(codes.age_from_label("v").alias("a")).collect()]
    assert got == ["ALL", "ALL", "15-49", None, None, "0-14", None]


def exact(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_round_half_away_on_ties(spark):
    random.seed(7)
    values = [2806.505, 1.005, -1.005, 0.125, -0.125, 2.675, 1.015, 0.0, -0.0]
    values += [random.randint(-10**8, 10**8) / 1000 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(codes.round_half_away("x").alias("r")).collect()]
    assert got == [exact(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=40))
def test_round_half_away_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(codes.round_half_away("x").alias("r")).collect()]
    assert got == [exact(v) for v in values]
