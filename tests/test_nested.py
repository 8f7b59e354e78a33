"""Nested-document jobs: JSON against SQL, XML against a plain-Python parse."""

import re
import xml.etree.ElementTree as ET

import pytest


def _model(doc_id, body):
    """Plain-Python reading of one record body: the flattened rows, or None if unparsable."""
    try:
        rec = ET.fromstring(re.sub(r"xsi:nil", "xsi_nil", body))
    except ET.ParseError:
        return None

    def text(el):
        return None if el is None else (el.text or "")

    f1 = text(rec.find("field1"))
    field1 = int(f1.strip()) if f1 not in (None, "") else None
    ns = rec.find("ns")
    nsv = [text(ns.find(k)) if ns is not None else None for k in ("nf1", "nf2", "nf3")]
    base = [doc_id, rec.get("attribute1"), field1, text(rec.find("field2"))]
    entries = rec.findall("nls/ns2")
    if not entries:
        return [tuple(base + [None, None, None] + nsv)]
    out = []
    for e in entries:
        nf11 = e.find("nf11")
        v11 = None if nf11 is None or nf11.get("xsi_nil") == "true" else (nf11.text or "")
        out.append(tuple(base + [v11, text(e.find("nf12")), text(e.find("nf13"))] + nsv))
    return out


def expected_xml_rows(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/landed_docs.parquet").where("kind = 'record_xml'").collect()
    expected = []
    for d in docs:
        rows = _model(d.doc_id, d.body)
        if rows is not None:
            expected += rows
    return docs, expected


def test_field_inventory_on_odd_documents(spark):
    from lakeside.operators.json_fields import field_inventory

    # documents made up for the test, some of them damaged on purpose
    bodies = ['{"a": [1, "x", null, {"b/c": 2}], "~": true}', '{"a": [], "ü.v w": 1e999}', '{"a": 1, "a": 2}', '{"a": ', '{"a": NaN}', "", None,
              '{} {}', '"\\ud800"', " 7 ", "9" * 5000, "[" * 100_000]
    docs = spark.createDataFrame([(b, i) for i, b in enumerate(bodies, 1)], "body string, at long").selectExpr("body", "timestamp_seconds(at) at")
    got = {(r.path, r.json_type): (r.doc_count, r.value_count, int(r.first_received.timestamp())) for r in field_inventory(docs, "body", "at").collect()}
    assert got == {
        ("", "object"): (2, 2, 1), ("", "string"): (1, 1, 9), ("", "number"): (2, 2, 10), ("/a", "array"): (2, 2, 1),
        ("/a/*", "number"): (1, 1, 1), ("/a/*", "string"): (1, 1, 1), ("/a/*", "null"): (1, 1, 1), ("/a/*", "object"): (1, 1, 1),
        ("/a/*/b~1c", "number"): (1, 1, 1), ("/~0", "boolean"): (1, 1, 1), ("/ü.v w", "number"): (1, 1, 2)}
