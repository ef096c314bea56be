"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest

from siteledger.functions import (email_domain, generator_status, is_present, like, parse_compact,
                                  parse_mdy_dash, parse_mdy_slash, parse_shipping_description, pct,
                                  round_to, safe_ratio, snapshot_stamp, street_address, url_id)
from siteledger.functions.hazmat import SHIPPING_FIELDS
from siteledger.functions.text import code_prefix, composite_key
from siteledger.plans.shipments import parse_shipping_descriptions, waste_line_profile


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_email_domain_and_presence(spark):
    df = one_col(spark, ["a@x.example", "a@b@c", "no-at", "", None, " P@Y.EXAMPLE ", "0.0"])
    got = [tuple(r) for r in df.select(email_domain("v"), is_present("v")).collect()]
    assert got == [("x.example", True), ("b", True), ("", True), ("", False), (None, False),
                   ("Y.EXAMPLE ", True), ("", False)]


def test_like_has_no_escape_and_folds_case_only_when_asked(spark):
    df = one_col(spark, ["ACME_1", "ACMEx1", "acme_1", "50%\\off", None])
    got = [tuple(r) for r in df.select(like("v", "ACME_1"), like("v", "acme\\_1", True),
                                       like("v", "%\\%", False)).collect()]
    assert got[0] == (True, False, False)
    assert got[1] == (True, False, False)
    assert got[2] == (False, False, False)
    assert got[3][2] is True
    assert got[4] == (None, None, None)


def test_month_day_year_dates(spark):
    df = one_col(spark, ["01-15-2024", "1-5-2024", "02-30-2024", "unknown", None, "12-31-23"])
    got = [r[0] for r in df.select(parse_mdy_dash("v")).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 5), None, None, None, None]
    slash = one_col(spark, ["4/10/2024", "04/10/2024", "04-10-2024"])
    assert [r[0] for r in slash.select(parse_mdy_slash("v")).collect()] == [dt.date(2024, 4, 10)] * 2 + [None]


def test_compact_dates_reject_partial_and_invalid(spark):
    df = one_col(spark, ["20240229", "20230229", "2024011", "2024-01-01", None])
    assert [r[0] for r in df.select(parse_compact("v")).collect()] == [dt.date(2024, 2, 29), None, None, None, None]


def test_ratios_round_as_documented(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (5, 40), (1, 16)], "n long, d long")
    rows = df.select(safe_ratio("n", "d", 100.0, 1).alias("even"), pct("n", "d", 1, "half_up").alias("up"),
                     safe_ratio("n", "d", 1.0, 2).alias("r2")).collect()
    assert [r.even for r in rows] == [12.5, 33.3, 0.0, 12.5, 6.2]
    assert [r.up for r in rows] == [12.5, 33.3, 0.0, 12.5, 6.3]
    assert [r.r2 for r in rows] == [0.12, 0.33, 0.0, 0.12, 0.06]
    half = spark.createDataFrame([(2.675,), (0.125,)], "x double")
    assert [r[0] for r in half.select(round_to("x", 2, "half_even")).collect()] == [2.68, 0.12]


@pytest.mark.parametrize("scheme,expected", [
    ("standard", ["LQG", "SQG", "VSQG", "Not a Generator", "Other", "Other"]),
    ("reporter", ["LQG", "SQG", "VSQG", "NON REPORTER", "OTHER", "OTHER"]),
    ("industry", ["LQG", "SQG", "SQG", "Non-reporter", "Unknown", None]),
])
def test_generator_schemes(spark, scheme, expected):
    df = one_col(spark, ["1", "2", "3", "N", "U", None])
    assert [r[0] for r in df.select(generator_status("v", scheme)).collect()] == expected


def test_shipping_descriptions(spark):
    texts = ["UN1993, WASTE LIQUIDS, N.O.S. (ACETONE, XYLENE), 3, PG II",
             "RQ, UN2924, WASTE MIX, 3 (8), III",
             "UN1950, AEROSOLS, 2.1",
             "NA3077, WASTE SOLID, 9, III",
             None]
    rows = one_col(spark, texts).select(*parse_shipping_description("v")).collect()
    assert tuple(rows[0]) == ("UN1993", "WASTE LIQUIDS, N.O.S.", "ACETONE, XYLENE", "3", "", "II")
    assert tuple(rows[1]) == ("UN2924", "WASTE MIX", "", "3", "8", "III")
    assert tuple(rows[2]) == ("",) * 6
    assert tuple(rows[3]) == ("",) * 6
    assert tuple(rows[4]) == (None,) * 6


@pytest.mark.parametrize("text,fields", [
    ("RQ UN1993, A, B (C, D), 4.1 (6.1), PG III x", ("UN1993", "A, B", "C, D", "4.1", "6.1", "III")),  # anywhere in the text
    ("un1993, A, 3, II", ("",) * 6), ("UN1993, A, 3, ii", ("",) * 6),  # case counts
    ("UN199, A, 3, II", ("",) * 6), ("UN1993 A, 3, II", ("",) * 6),  # four digits, then a comma
    ("UN1993, A, 3, II, B, 8, I", ("UN1993", "A", "", "3", "", "II")),  # the shortest name
    ("UN1993, A (B) C (D), 8, I", ("UN1993", "A", "B) C (D", "8", "", "I")),
    ("UN1993, A (B) C, 8, I", ("UN1993", "A (B) C", "", "8", "", "I")),  # only names right before the class
    ("UN1993, A (B, 3, II), 4, I", ("UN1993", "A", "B, 3, II", "4", "", "I")),
    ("UN1993, A, 8 I", ("UN1993", "A", "", "8", "", "I")), ("UN1993,A,8PGI", ("UN1993", "A", "", "8", "", "I")),
    ("UN1993, A, 2.1", ("",) * 6), ("UN1993, A, II", ("",) * 6), ("", ("",) * 6),
    ("UN1993,, 3, II, B, 8, I", ("",) * 6), ("UN1993,, 3, II UN1230, B, 8, I", ("",) * 6),  # no name
    ("UN1993,(A) B (C), 8, I", ("UN1993", "(A) B (C)", "", "8", "", "I")),  # a name that begins with a parenthesis
    ("UN1993, A\nB, 3 ((8), II", ("UN1993", "A\nB", "", "3", "8", "II")),
    ("\U0001F6E2 UN1993, A (B), 3, II", ("UN1993", "A", "B", "3", "", "II"))])  # a character outside the 16-bit range
def test_every_clause_of_a_shipping_description(spark, text, fields):
    assert tuple(one_col(spark, [text]).select(*parse_shipping_description("v")).first()) == fields


def test_each_shipping_field_searches_the_text_once(spark):
    lines = one_col(spark, ["UN1993, A, 3, II"]).withColumnRenamed("v", "dot_printed_information")
    plan = parse_shipping_descriptions(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") == len(SHIPPING_FIELDS)


def test_waste_lines_are_profiled_with_their_fields(spark):
    both = "UN1993, PAINT, 3, II"
    rows = [("M1", both, None), ("M1", both, None), ("M2", both, None), ("M2", None, " rags "), ("M3", None, None)]
    lines = spark.createDataFrame(rows, "manifest_tracking_number string, dot_printed_information string, "
                                        "non_haz_waste_description string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in waste_line_profile(lines).collect()}
    assert got == {(both, None): (2, 3, "UN1993", "3", "II"), (None, " rags "): (1, 1, "", "", ""), (None, None): (1, 1, "", "", "")}


def test_keys_addresses_prefixes_and_links(spark):
    df = spark.createDataFrame([("A", None, "12"), ("A", "b", None), (None, None, "421")],
                               "a string, b string, c string")
    got = df.select(composite_key(["a", "b"]), composite_key(["a", "b"], skip_nulls=True),
                    street_address("b", "c"), code_prefix("c", 3)).collect()
    assert [tuple(r) for r in got] == [(None, "A", "12", None), ("A|b", "A|b", "b", None), (None, "", "421", "421")]
    links = one_col(spark, ["https://calls.example/view?id=42", "https://x/view?x=1&id=7&t=2",
                            "https://calls.example/home", "https://x/?id=abc", None])
    assert [r[0] for r in links.select(url_id("v")).collect()] == ["42", "7", None, None, None]


def test_snapshot_stamp_is_the_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 8),), (dt.date(2024, 7, 14),), (dt.date(2024, 7, 15),)], "d date")
    assert [r[0] for r in df.select(snapshot_stamp("d")).collect()] == [
        "2024-07-08T03-00-00-0400", "2024-07-08T03-00-00-0400", "2024-07-15T03-00-00-0400"]


def test_flatten_structs(spark):
    from siteledger.functions import flatten_structs
    df = spark.createDataFrame([((1, ("x", [1, 2])),)], "r struct<a:int, b:struct<c:string, d:array<int>>>")
    flat = flatten_structs(df)
    assert flat.columns == ["r.a", "r.b.c", "r.b.d"]
    assert tuple(flat.first()) == (1, "x", [1, 2])
