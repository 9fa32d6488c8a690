"""Customer jobs against their statements and on small cases worked out by hand."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from clickpulse.plans import pages, visitors
from clickpulse.plans import statements as sql
from tests.util import at, raw_lines
DAY = 86400


def test_only_three_digits_are_a_status(spark):
    start = "1.1.1.1 u - 01/01/2024:00:00:00 +0000 "
    lines = [start + tail for tail in ("GET /a HTTP/1.1 404 12", "GET /a HTTP/1.1 200 12", "POST /a HTTP/1.1 503", "GET /a HTTP/1.1 4040",
                                       "GET /b HTTP/1.1 200 1", "GET /c", "GET /d HTTP/1.1 600 1")]
    assert [tuple(r) for r in pages.error_counts(raw_lines(spark, lines)).collect()] == [("/a", 3, 1, 1)]


def test_search_terms_are_decoded_only_if_sound(spark):
    urls = {"/search?q=red+shoe": "red shoe", "/search?page=2&q=red%20shoe&q=x": "red shoe", "/search?q=": "",
            "/search?q=caf%c3%A9": "café", "/search?q=caf%C3+x": "caf%C3+x", "/search?q=100%+wool": "100%+wool",
            "/search?q=%+1": "%+1", "/search?q=%EF%BF%BD": "�", "/search?q=%E1%EF%BF%BD": "%E1%EF%BF%BD",
            "/search?Q=a": None, "/search": None, "/items?q=a": None, "/search?q=%F0%9F%91%9F": "\U0001f45f"}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.term for r in table.select("url", visitors.search_term(table.url).alias("term")).collect()} == urls


def test_clicks_are_searches_followed_by_an_item(spark):
    steps = [("a", "/search?q=x+y", 0), ("a", "/item/1", 5), ("a", "/search?q=x%20y", 9), ("a", "/cart", 10),
             ("b", "/search?q=x+y", 0), ("b", "/item/1", 1801), ("b", "/search?q=z", 1900)]
    rows = [(ip, url, at(s), at(s), i) for i, (ip, url, s) in enumerate(steps)]
    requests = spark.createDataFrame(rows, "ip string, url string, ts timestamp, received_at timestamp, seq long")
    assert {tuple(r) for r in visitors.searches(requests).collect()} == {("x y", 3, 1), ("z", 1, 0)}
