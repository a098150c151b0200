"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from regmart.functions import text
from regmart.functions.dates import date_key, years_between
from regmart.functions.geo import haversine_km


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_clean_trims_only_plain_spaces(spark):
    assert one(spark, text.clean("v"), "  ab  ") == "ab"
    assert one(spark, text.clean("v"), "   ") is None
    assert one(spark, text.clean("v"), "\tab ") == "\tab"
    assert one(spark, text.clean("v"), None) is None


def test_pad_never_truncates(spark):
    assert one(spark, text.pad("v", 4), " 12 ") == "0012"
    assert one(spark, text.pad("v", 4), "123456") == "123456"
    assert one(spark, text.pad("v", 4), "") is None


def test_to_date_strict(spark):
    assert one(spark, text.to_date("v"), "20240229") == dt.date(2024, 2, 29)
    for bad in ("00000000", "20230230", "2023011", "", None, "2023-01-01"):
        assert one(spark, text.to_date("v"), bad) is None
    assert one(spark, text.to_date("v"), "18991231") == dt.date(1899, 12, 31)


def test_to_int_digits_only(spark):
    assert one(spark, text.to_int("v"), " 08 ") == 8
    assert one(spark, text.to_int("v"), "-1") is None
    assert one(spark, text.to_int("v"), "1.5") is None
    assert one(spark, text.to_int("v"), "99999999999") is None


def test_money_decimal_comma(spark):
    assert one(spark, text.to_money("v"), "1000,50") == Decimal("1000.50")
    assert one(spark, text.to_money("v"), "-3") == Decimal("-3.00")
    assert one(spark, text.to_money("v"), "1.234,56") is None
    assert one(spark, text.to_money("v"), "12,345") is None


def test_flags_are_strict(spark):
    assert one(spark, text.flag_sn("v"), "S") is True
    assert one(spark, text.flag_sn("v"), " N ") is False
    assert one(spark, text.flag_sn("v"), "s") is None


def test_stat_value_placeholders(spark):
    assert one(spark, text.stat_value("v", "bigint"), "-") == 0
    for blank in ("X", "..", "...", "", None):
        assert one(spark, text.stat_value("v", "bigint"), blank) is None
    assert one(spark, text.stat_value("v", "decimal(18,3)"), "12.5") == Decimal("12.500")


def test_mask_exactly_eleven_digits(spark):
    # Made-up names for the test, carrying made-up id-like digit runs.
    assert one(spark, text.mask_personal_ids("v"), "JOSE 12345678901") == "JOSE ***.***.***-**"
    assert one(spark, text.mask_personal_ids("v"), "A12345678901B") == "A***.***.***-**B"
    assert one(spark, text.mask_personal_ids("v"), "1234567890") == "1234567890"
    assert one(spark, text.mask_personal_ids("v"), "123456789012") == "123456789012"
    assert one(spark, text.mask_personal_ids("v"), "123.456.789-01") == "123.456.789-01"


def test_company_id_check_digits(spark):
    valid = text.company_id_valid(F.col("v"))
    assert one(spark, valid, "11222333000181") is True
    assert one(spark, valid, "12ABC34501DE35") is True
    assert one(spark, valid, "11222333000182") is False
    assert one(spark, valid, "11222333000181\n") is False
    assert one(spark, valid, "12abc34501de35") is False
    assert one(spark, valid, None) is False


def test_personal_id_check_digits(spark):
    # Made-up digit runs: one with valid check digits, one without.
    assert one(spark, text.personal_id_valid(F.col("v")), "52998224725") is True
    assert one(spark, text.personal_id_valid(F.col("v")), "52998224726") is False


def test_search_key_ignores_case_and_accents(spark):
    # The last name has its tilde as a combining mark of its own.
    for name in (" São JOÃO Ç ", "sao joao c", "SÃO Joa\u0303o C"):
        assert one(spark, text.search_key(F.col("v")) == text.search_key(F.lit("são joão ç")), name) is True
    assert one(spark, text.search_key(F.col("v")).contains(text.search_key(F.lit("E"))), "Jacarẽ") is True


def test_date_keys(spark):
    assert one(spark, date_key(F.col("v")), dt.date(2026, 9, 12), "v date") == 20260912
    assert one(spark, date_key(F.col("v")), None, "v date") == -1
    assert one(spark, date_key(F.col("v")), dt.date(1899, 12, 31), "v date") == -2


def test_age_in_years(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 12), dt.date(2026, 9, 12))], "a date, b date")
    assert df.select(years_between(F.col("a"), F.col("b"))).collect()[0][0] == 6.0


def test_haversine_null_safe(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, None, 1.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect()
    assert abs(r[0]["k"] - 111.19) < 0.01
    assert r[1]["k"] is None
