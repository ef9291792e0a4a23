"""GPX 1.0 track documents: flattening to points and writing back.

Documents are parsed with Spark's built-in XML reader (``from_xml``) into nested arrays,
so each point keeps its own ``time`` child (a document-level time is never mistaken for a
point's) and attribute order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.temporal import iso_utc_text, parse_utc_text

GPX_NAMESPACE = "http://www.topografix.com/GPX/1/0"
_POINT = "struct<_lat: double, _lon: double, time: string>"
GPX_SCHEMA = f"trk array<struct<trkseg: array<struct<trkpt: array<{_POINT}>>>>>"


def _without_prefix(doc: str) -> Column:
    """The document with plain tags where its own tags carry a prefix for the GPX namespace."""
    prefix = F.regexp_extract(doc, r"""xmlns:([\w.-]+)\s*=\s*["']""" + GPX_NAMESPACE + "[\"']", 1)
    tag = F.concat(F.lit(r"(</?)\Q"), prefix, F.lit(r":\E"))
    return F.when(prefix == "", F.col(doc)).otherwise(F.regexp_replace(F.col(doc), tag, F.lit("$1")))


def parse_gpx(docs: DataFrame, doc_col: str = "gpx", key: str = "track_id") -> DataFrame:
    """One row per track point: ``key, segment, seq, lat, lon, time`` in document order.

    ``segment`` numbers the document's trkseg elements and ``seq`` its points, both from
    0; ``time`` is the point's own time in UTC, NULL when absent."""
    parsed = docs.select(key, F.from_xml(_without_prefix(doc_col), GPX_SCHEMA).alias("_g"))
    segs = F.flatten(F.transform(F.col("_g.trk"), lambda t: F.coalesce(t["trkseg"], F.array())))
    numbered = F.flatten(F.transform(
        segs, lambda s, i: F.transform(F.coalesce(s["trkpt"], F.array()),
                                       lambda p: F.struct(i.alias("segment"), p.alias("p")))))
    flat = parsed.select(key, F.posexplode(numbered).alias("seq", "_pt"))
    return flat.select(key, F.col("_pt.segment").cast("int").alias("segment"), F.col("seq").cast("int"),
                       F.col("_pt.p._lat").alias("lat"), F.col("_pt.p._lon").alias("lon"),
                       parse_utc_text(F.col("_pt.p.time")).alias("time"))


def read_gpx_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of GPX files, one document per file, keyed by file path; a folder
    partitioned by ``track_id`` yields that column too."""
    return spark.read.text(path, wholetext=True).withColumn("file_name", F.col("_metadata.file_path"))


def gpx_documents(points: DataFrame, key: str = "track_id", decimals: int = 10) -> DataFrame:
    """One GPX 1.0 document per track from point rows ``key, segment, seq, lat, lon, time``:
    one trkseg per segment, points in seq order, coordinates to ``decimals`` places and a
    whole-second UTC time child when the point has a time."""
    fmt = f'<trkpt lat="%.{decimals}f" lon="%.{decimals}f">'
    time_el = F.when(F.col("time").isNotNull(),
                     F.concat(F.lit("<time>"), iso_utc_text("time"), F.lit("</time>"))).otherwise(F.lit(""))
    pt = F.concat(F.format_string(fmt, F.col("lat"), F.col("lon")), time_el, F.lit("</trkpt>"))
    segs = (points.select(key, "segment", "seq", pt.alias("_pt"))
                  .groupBy(key, "segment")
                  .agg(F.array_sort(F.collect_list(F.struct("seq", "_pt"))).alias("_pts")))
    segs = segs.select(key, "segment", F.concat(F.lit("<trkseg>"),
                                                F.array_join(F.transform("_pts", lambda s: s["_pt"]), ""),
                                                F.lit("</trkseg>")).alias("_seg"))
    docs = segs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("segment", "_seg"))).alias("_segs"))
    head = f'<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="1.0" creator="fieldkit" xmlns="{GPX_NAMESPACE}"><trk>'
    body = F.array_join(F.transform("_segs", lambda s: s["_seg"]), "")
    return docs.select(key, F.concat(F.lit(head), body, F.lit("</trk></gpx>\n")).alias("gpx"))


def write_gpx(points: DataFrame, out_dir: str, key: str = "track_id") -> None:
    """Write one GPX file per track into ``out_dir/<key>=<id>/``."""
    gpx_documents(points, key).write.partitionBy(key).text(out_dir)
