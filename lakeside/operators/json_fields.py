"""The fields of JSON documents whose structure isn't known in advance."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _object(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a name is repeated")
    return found


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


# numbers are only recognised, so their size doesn't matter
_DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_number)
_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def fields(body: str | None) -> Counter:
    """How often each pair of path and type occurs in a document; none if it isn't well-formed."""
    try:
        todo, found = [("", _DECODER.decode(body or ""))], Counter()
    except (ValueError, RecursionError):
        return Counter()
    while todo:
        path, value = todo.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}/*", inner) for inner in value]
    return found


def field_inventory(docs: DataFrame, body: str, received: str) -> DataFrame:
    """``path``, ``json_type``, ``doc_count``, ``value_count`` and ``first_received`` of everything found in the documents.

    A path has '/' and the name for each field on the way, with '~' and '/' in a name written '~0' and '~1', and '/*' for each
    array element; the whole document has the path ''.  Documents that aren't one well-formed JSON value, repeat a name in
    an object or are nested deeper than Python can read (about a thousand levels) are left out.  Counts are added up batch by batch before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_with, values, first = Counter(), Counter(), {}
            for text, at in zip(batch.column("body"), batch.column("at").to_pylist()):
                found = fields(text.as_py())
                docs_with.update(found.keys())
                values.update(found)
                if at is not None:
                    first.update({field: min(at, first.get(field, at)) for field in found})
            paths = [path.encode("utf-8", "replace").decode() for path, _ in values]
            yield pa.RecordBatch.from_arrays([
                pa.array(paths, pa.string()), pa.array([kind for _, kind in values], pa.string()), pa.array([docs_with[f] for f in values], pa.int64()),
                pa.array(list(values.values()), pa.int64()), pa.array([first.get(f) for f in values], pa.int64())], ["path", "json_type", "docs", "n", "at"])

    found = docs.select(F.col(body).alias("body"), F.unix_micros(received).alias("at")).mapInArrow(
        run, "path string, json_type string, docs long, n long, at long")
    return found.groupBy("path", "json_type").agg(
        F.sum("docs").alias("doc_count"), F.sum("n").alias("value_count"), F.timestamp_micros(F.min("at")).alias("first_received"))
