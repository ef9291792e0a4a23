"""Parsing rules of text columns and raw formats, on made-up lines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fieldkit.functions.colour import rgb_to_hsv, rgb_to_lab
from fieldkit.functions.text import rating, words
from fieldkit.plans.accesslog import parse_access_lines
from fieldkit.plans.pagecounts import parse_pagecounts
from fieldkit.sources.comments import COMMENT_SCHEMA, parse_json_objects
from fieldkit.sources.gpx import gpx_documents, parse_gpx


def test_rating_extraction(spark):
    texts = ["This is 12/10", "9.5/10 or 12/10", "130/100 wow", "5/100", "1776/10", "no rating", None, "a.7/10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(rating("t")).collect()]
    assert got == [12.0, 9.5, 130.0, 5.0, 1776.0, None, None, 7.0]


def test_words_split_on_ascii_only(spark):
    # made-up text with curly quotes, a no-break space and a vertical tab
    text = "Hello, WORLD!! it’s fine\x0bok_then  “quoted”"
    got = spark.createDataFrame([(text,)], "t string").select(words("t")).first()[0]
    assert got == ["hello", "world", "it’s fine", "ok", "then", "“quoted”"]


def test_access_log_grammar(spark):
    # made-up log lines
    lines = ['h1.example - - [01/Aug/2026:00:03:40 -0400] "GET /a HTTP/1.0" 200 2933',
             '10.0.0.1 - - [01/Aug/2026:00:03:40 +0000] "POST /b?x=1 HTTP/1.1" 404 0',
             'h2 - - [01/Aug/2026:00:03:40 -0400] "GET /a HTTP/1.0" 304 -',
             'h3 - bob [01/Aug/2026:00:03:40 -0400] "GET /a HTTP/1.0" 200 10',
             'h4 - - [01/Aug/2026:00:03:40 -0400] "get /a HTTP/1.0" 200 10',
             'h5 - - [01/Aug/2026:00:03:40 -0400] "GET /a b HTTP/1.0" 200 10',
             'h6 - - [01/Aug/2026:00:03:40 -0400] "GET /a HTTP/1.0" 200 10 ', '',
             'h7 - - [01/Aug/2026:00:03:40 -0400] "GET /a HTTP/1.0" 200 10\r']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_access_lines(df).collect()]
    assert got == [("h1.example", 2933), ("10.0.0.1", 0)]


def test_pagecount_lines(spark):
    rows = [("pagecounts-20160801-130000.gz", "en Main_Page 10 100"),
            ("pagecounts-20160801-130001", 'en "Quoted_title 3 30'),
            ("pagecounts-20160801-130000.gz", "en Bad x 1"),
            ("pagecounts-20160801-130000.gz", "en Too many fields 1 2"),
            ("pagecounts-20160801-130000.gz", ""),
            ("pagecounts-20160801-130000.gz", "de  5 5"),
            ("pagecounts-20160801-130000.gz", "en Big 99999999999999999999 1")]
    df = spark.createDataFrame(rows, "file_name string, line string")
    got = [tuple(r) for r in parse_pagecounts(df).select("hour", "language", "page", "requests", "bytes").collect()]
    assert got == [("20160801-13", "en", "Main_Page", 10, 100), ("20160801-13", "en", '"Quoted_title', 3, 30)]


def test_colour_known_values(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0), (0.5, 0.5, 0.5), (0.0, 0.0, 0.0)], "r double, g double, b double")
    lab = df.select(*rgb_to_lab(F.col("r"), F.col("g"), F.col("b"))).collect()
    assert all(math.isclose(a, b, abs_tol=1e-3) for a, b in zip(lab[0], (53.2406, 80.0923, 67.2028)))
    hsv = df.select(*rgb_to_hsv(F.col("r"), F.col("g"), F.col("b"))).collect()
    assert tuple(hsv[0]) == (0.0, 1.0, 1.0) and tuple(hsv[1]) == (0.0, 0.0, 0.5) and tuple(hsv[2]) == (0.0, 0.0, 0.0)


# A made-up GPX document: metadata time, lon before lat, a point without time, two segments.
GPX = ('<?xml version="1.0"?><gpx version="1.0" xmlns="http://www.topografix.com/GPX/1/0">'
       '<time>2020-01-01T00:00:00Z</time><trk><trkseg>'
       '<trkpt lon="-123.5" lat="49.25"><ele>3</ele><time>2026-04-01T10:00:00Z</time></trkpt>'
       '<trkpt lat="49.26" lon="-123.51"></trkpt></trkseg><trkseg>'
       '<trkpt lat="49.27" lon="-123.52"><time>2026-04-01T10:00:07Z</time></trkpt></trkseg></trk></gpx>')


def test_gpx_parse_and_round_trip(spark):
    docs = spark.createDataFrame([(7, GPX)], "track_id long, gpx string")
    pts = parse_gpx(docs).orderBy("seq").collect()
    assert [(p.segment, p.seq, p.lat, p.lon) for p in pts] == [(0, 0, 49.25, -123.5), (0, 1, 49.26, -123.51),
                                                                (1, 2, 49.27, -123.52)]
    assert pts[1].time is None and pts[0].time is not None
    again = parse_gpx(gpx_documents(parse_gpx(docs))).orderBy("seq").collect()
    assert [(p.segment, p.seq, p.lat, p.lon, p.time) for p in again] == \
        [(p.segment, p.seq, p.lat, p.lon, p.time) for p in pts]


def test_gpx_with_a_namespace_prefix(spark):
    """Made-up walks, with and without a prefix."""
    plain = ('<gpx xmlns="http://www.topografix.com/GPX/1/0"><time>2020-01-01T00:00:00Z</time><trk><trkseg>'
             '<trkpt lon="2" lat="1"><time>2020-01-02T00:00:00Z</time></trkpt></trkseg></trk></gpx>')
    prefixed = plain.replace("</", "<@").replace("<", "<g.x:").replace("<g.x:@", "</g.x:").replace("xmlns=", "xmlns:g.x=")
    got = parse_gpx(spark.createDataFrame([(1, plain), (2, prefixed)], "track_id long, gpx string")).orderBy("track_id").collect()
    assert len(got) == 2 and tuple(got[0])[1:] == tuple(got[1])[1:] and got[0].lat == 1


def test_text_fields_of_another_type_are_null(spark):
    """Made-up records."""
    lines = ['{"id": "a", "author": 5, "body": {"x": 1}, "score": "7", "edited": true}', '{"id": "b", "author": "5", "body": null, "score": 7}', "[1]"]
    good, bad = parse_json_objects(spark.createDataFrame([(x, "f") for x in lines], "value string, file_name string"), COMMENT_SCHEMA)
    got = {r.id: (r.author, r.body, r.score, r.edited) for r in good.collect()}
    assert got == {"a": (None, None, None, None), "b": ("5", None, 7, None)} and bad.count() == 1
