"""Declared record schemas (Avro schema JSON) as Spark types.

Avro serves only as a schema language here: payloads are JSON.  A registry is
a table of ``(schema_name, topic, avsc)`` rows; it is metadata (a handful of
rows), so it is read once on the driver to build the plan's types.

Rules: ``logicalType`` written on the *field* is ignored, so such fields stay
``long``; block and line comments are allowed; the text may hold one record or a
list of records, and later records may refer to earlier ones by name.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro primitive type names and their Spark types.
PRIMITIVES = {
    "null": T.NullType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
}

_COMMENT_OR_STRING = re.compile(r'"(?:\\.|[^"\\])*"|/\*.*?\*/|//[^\n]*', re.S)


def strip_comments(text: str) -> str:
    """Remove ``/* */`` and ``//`` comments outside JSON strings."""
    return _COMMENT_OR_STRING.sub(lambda m: m.group(0) if m.group(0).startswith('"') else "", text)


def _short(name: str) -> str:
    return name.rsplit(".", 1)[-1]


def _to_spark(t, named: dict[str, T.DataType]) -> T.DataType:
    if isinstance(t, str):
        if t in PRIMITIVES:
            return PRIMITIVES[t]
        if t in named:
            return named[t]
        if _short(t) in named:
            return named[_short(t)]
        raise ValueError(f"unknown Avro type {t!r}")
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        if len(branches) == 1:
            return _to_spark(branches[0], named)
        return T.StringType()
    kind = t.get("type")
    if kind == "record":
        fields = [T.StructField(f["name"], _to_spark(f["type"], named), True) for f in t.get("fields", [])]
        st = T.StructType(fields)
        named[t["name"]] = st
        named[_short(t["name"])] = st
        return st
    if kind == "array":
        return T.ArrayType(_to_spark(t["items"], named), True)
    if kind == "map":
        return T.MapType(T.StringType(), _to_spark(t["values"], named), True)
    if kind == "enum":
        return T.StringType()
    if kind == "fixed":
        return T.BinaryType()
    return _to_spark(kind, named)


def parse_avsc(text: str) -> dict[str, T.StructType]:
    """All records of an Avro schema text, by full and short name."""
    doc = json.loads(strip_comments(text))
    named: dict[str, T.DataType] = {}
    for item in doc if isinstance(doc, list) else [doc]:
        _to_spark(item, named)
    return {k: v for k, v in named.items() if isinstance(v, T.StructType)}


def json_field(doc: Column, names: tuple[str, ...]) -> Column:
    """The value at a path of field names in parsed JSON; null where it is absent."""
    steps = []
    for name in names:
        quote = next((q for q in "'\"" if q not in name), None)
        if quote is None:
            # no path can hold such a name, but a map's key can
            doc = F.try_variant_get(F.variant_get(doc, "$" + "".join(steps), "variant"), "$", "map<string,variant>")[name]
            steps = []
        else:
            steps.append(f"[{quote}{name}{quote}]")
    return F.variant_get(doc, "$" + "".join(steps), "variant") if steps else doc


def long_fields(st: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Names on the way to every ``long`` field, at any depth of nested records."""
    out = []
    for f in st.fields:
        names = prefix + (f.name,)
        if isinstance(f.dataType, T.LongType):
            out.append(names)
        elif isinstance(f.dataType, T.StructType):
            out.extend(long_fields(f.dataType, names))
    return out


@dataclass
class SchemaRegistry:
    """Declared records by name, and the record that types each topic."""

    records: dict[str, T.StructType] = field(default_factory=dict)
    topics: dict[str, str] = field(default_factory=dict)

    def for_topic(self, topic: str) -> T.StructType | None:
        name = self.topics.get(topic)
        return self.records.get(name) if name else None

    def record(self, name: str) -> T.StructType:
        return self.records[name]

    @classmethod
    def from_table(cls, schemas: DataFrame) -> SchemaRegistry:
        reg = cls()
        for row in schemas.select("schema_name", "topic", "avsc").collect():
            parsed = parse_avsc(row["avsc"])
            reg.records.update(parsed)
            if row["schema_name"] not in parsed:
                raise ValueError(f"schema text for {row['schema_name']!r} declares no such record")
            if row["topic"]:
                reg.topics[row["topic"]] = row["schema_name"]
        return reg

    @classmethod
    def from_texts(cls, texts: dict[str, str], topics: dict[str, str] | None = None) -> SchemaRegistry:
        reg = cls()
        for text in texts.values():
            reg.records.update(parse_avsc(text))
        reg.topics.update(topics or {})
        return reg
