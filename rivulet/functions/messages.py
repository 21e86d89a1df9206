"""Message and document shaping: JSON payloads in, typed records out, and back.

A message has the broker columns ``key, value, topic, partition, offset,
timestamp, timestampType``.  Decoding turns the JSON ``value`` into typed columns,
optionally keeping the broker columns in a struct column ``kafka`` (the
*envelope*).  Encoding turns rows back into JSON messages or search documents.

Everything is a built-in expression (``from_json``, ``to_json`` and the variant
functions), so decoding runs inside the JVM with no Python in the path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = "kafka"
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def payload_text(c: str | Column = "value") -> Column:
    """The payload as UTF-8 text (binary and string payloads alike)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text parses as JSON and is an object."""
    return F.try_parse_json(text).isNotNull() & text.rlike(r"^\s*\{")


# --- decoding -----------------------------------------------------------------

def attach_envelope(messages: DataFrame) -> Column:
    """All seven broker columns in one struct, to travel beside the payload."""
    return F.struct(*[F.col(c) for c in MESSAGE_COLUMNS if c in messages.columns]).alias(ENVELOPE)


def _open_text(t: T.DataType) -> T.DataType:
    """The type with every text replaced by a variant, which still knows what the JSON value was."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _open_text(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_open_text(t.elementType))
    if isinstance(t, T.MapType):
        return T.MapType(t.keyType, _open_text(t.valueType))
    return T.VariantType() if isinstance(t, T.StringType) else t


def _only_text(c: Column, t: T.DataType) -> Column:
    """Undo :func:`_open_text`: JSON strings become text, any other value in their place is null."""
    if _open_text(t) == t:
        return c
    if isinstance(t, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_only_text(c[f.name], f.dataType).alias(f.name) for f in t.fields]))
    if isinstance(t, T.ArrayType):
        return F.transform(c, lambda x: _only_text(x, t.elementType))
    if isinstance(t, T.MapType):
        return F.transform_values(c, lambda _, x: _only_text(x, t.valueType))
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def decode_json_schema(
    messages: DataFrame, schema: T.StructType, *, value: str = "value", keep_envelope: bool = True, also: tuple[str, ...] = ()
) -> DataFrame:
    """Type JSON payloads by a declared record; the columns ``also`` of the messages come first.

    Undeclared fields are left out; missing or wrongly typed ones are null (other
    fields of the same message survive).  A payload that is not a JSON object
    gives a row whose payload columns are all null.
    """
    cols = [*also, F.from_json(payload_text(value), _open_text(schema)).alias("_payload")]
    if keep_envelope:
        cols.append(attach_envelope(messages))
    out = messages.select(*cols)
    expanded = [_only_text(F.col("_payload")[f.name], f.dataType).alias(f.name) for f in schema.fields]
    return out.select(*also, *expanded, *([F.col(ENVELOPE)] if keep_envelope else []))


# a quoted field name, or one of the types that a variant's schema names differently
_SCHEMA_WORD = re.compile(r"`(?:[^`]|``)*`(?=:)|[^\s<>,:`]+(?=:)|OBJECT(?=<)|\bVARIANT\b|\bVOID\b|\bDECIMAL\((\d+),\s*(\d+)\)")


def json_reader_type(variant_schema: str) -> str:
    """Map an aggregated variant schema to the types Spark's JSON reader infers.

    Objects become structs (fields in name order), integers ``bigint``, other
    numbers ``double``, fields seen with conflicting types ``string`` (the JSON
    text of the value), and fields only ever null ``string``.  Field names stay.
    """
    def reader_type(found: re.Match) -> str:
        word, digits, decimals = found[0], found[1], found[2]
        if found.string[found.end():found.end() + 1] == ":":
            return word
        if digits:
            return "DOUBLE" if int(decimals) else "BIGINT" if int(digits) <= 18 else word
        return {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}[word]

    return _SCHEMA_WORD.sub(reader_type, variant_schema)


def infer_payload_schema_counted(messages: DataFrame, *, value: str = "value") -> tuple[str, int]:
    """One schema over all JSON-object payloads (a DDL type string), and the number
    of payloads that are null or not an object, from a single aggregation pass.

    ``schema_of_variant_agg`` merges per-row schemas with partial aggregation, so
    inference costs one pass and a schema-sized result, never the data itself.
    """
    text = payload_text(value)
    obj = F.coalesce(is_json_object(text), F.lit(False))
    row = messages.select(value).agg(
        F.schema_of_variant_agg(F.when(obj, F.try_parse_json(text))).alias("s"),
        F.count_if(~obj).alias("skipped"),
    ).first()
    skipped = int(row["skipped"] or 0)
    if row["s"] is None or not row["s"].startswith("OBJECT"):
        return "STRUCT<>", skipped
    return json_reader_type(row["s"]), skipped


def infer_payload_schema(messages: DataFrame, *, value: str = "value") -> str:
    """One schema over all JSON-object payloads, as a DDL type string."""
    return infer_payload_schema_counted(messages, value=value)[0]


def decode_json_inferred(
    messages: DataFrame, *, value: str = "value", keep_envelope: bool = False, schema: str | None = None
) -> DataFrame:
    """Expand JSON-object payloads to columns with a schema inferred over all of them.

    Messages whose value is null or not a JSON object give no row; callers that
    need their number count them with :func:`skipped_payloads`.
    """
    ddl = schema or infer_payload_schema(messages, value=value)
    text = payload_text(value)
    kept = messages.where(is_json_object(text))
    parsed = F.from_json(text, ddl).alias("_payload")
    out = kept.select(parsed, *([attach_envelope(messages)] if keep_envelope else []))
    return out.select("_payload.*", *([F.col(ENVELOPE)] if keep_envelope else []))


def skipped_payloads(messages: DataFrame, *, value: str = "value") -> Column:
    """Count expression of messages that decode to no document (null or not an object)."""
    text = payload_text(value)
    return F.count_if(~F.coalesce(is_json_object(text), F.lit(False))).alias("skipped_payloads")


def strip_envelope(df: DataFrame) -> DataFrame:
    """Remove the reserved envelope column, if present, before writing."""
    return df.drop(ENVELOPE) if ENVELOPE in df.columns else df


def payload_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ENVELOPE]


# --- encoding -----------------------------------------------------------------

def encode_messages(df: DataFrame, topic: str) -> DataFrame:
    """Each whole row as one JSON message with no key; null fields are omitted."""
    body = F.to_json(F.struct(*[F.col(c) for c in payload_columns(df)]))
    return df.select(F.coalesce(body, F.lit("{}")).alias("value"), F.lit(topic).alias("topic"))


def encode_messages_keyed(df: DataFrame, topic: str) -> DataFrame:
    """As :func:`encode_messages`, reusing each message's incoming key."""
    body = F.to_json(F.struct(*[F.col(c) for c in payload_columns(df)]))
    return df.select(
        F.col(f"{ENVELOPE}.key").alias("key"), F.coalesce(body, F.lit("{}")).alias("value"), F.lit(topic).alias("topic")
    )


def encode_messages_with_key(df: DataFrame, topic: str, key_column: str) -> DataFrame:
    """As :func:`encode_messages`, keyed by the text of one of the row's columns."""
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload_columns(df)]))
    return df.select(
        F.col(f"`{key_column}`").cast("string").cast("binary").alias("key"),
        F.coalesce(body, F.lit("{}")).alias("value"),
        F.lit(topic).alias("topic"),
    )


# --- laying processed rows over their raw payload ------------------------------

_MAP = "map<string,variant>"


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _as_map(v: Column) -> Column:
    """A variant as ``map<string,variant>`` when it is an object, else null."""
    return F.try_variant_get(v, "$", _MAP)


def _struct_paths(st: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.StructType]]:
    """Every nested record of the row's type, parents before children."""
    out = [(prefix, st)]
    for f in st.fields:
        if isinstance(f.dataType, T.StructType):
            out.extend(_struct_paths(f.dataType, prefix + (f.name,)))
    return out


def _name(kind: str, path: tuple[str, ...]) -> str:
    return "__".join([f"_{kind}", *[str(i) for i in range(len(path))]]) + "_" + str(abs(hash(path)))


def _replacer(path: tuple[str, ...], children: list[str], merged: dict):
    """Lambda for ``transform_values``: a set key holding a nested record takes the
    recursively merged object when the original also holds an object there."""

    def replace(k: Column, val: Column) -> Column:
        out = val
        for c in children:
            child_o = F.col(_name("o", path + (c,)))
            out = F.when((k == F.lit(c)) & child_o.isNotNull(), F.to_variant_object(merged[path + (c,)])).otherwise(out)
        return out

    return replace


def _merge_columns(raw: Column, row: Column, st: T.StructType) -> tuple[list[Column], list[Column], Column]:
    """Columns for a recursive merge of the processed row over the raw payload.

    Per nested record path P: ``o_P``, the original object at P as a map (null when
    not an object); ``v_P``, the row's non-null fields at P as a map.  The merged map
    at P keeps original keys the row does not set, and replaces each set key by the
    row's value, merged recursively where both sides hold an object.  Every map is
    one column computed once, so the plan stays linear in the record's size.
    """
    paths = _struct_paths(st)
    first, second = [], []
    for path, _ in paths:
        proc = row
        for p in path:
            proc = proc[p]
        if path:
            parent_o = F.col(_name("o", path[:-1]))
            orig = _as_map(_get(parent_o, path[-1]))
        else:
            orig = F.from_json(raw, _MAP)
        first.append(orig.alias(_name("o", path)))
        second.append(F.from_json(F.to_json(proc), _MAP).alias(_name("v", path)))
    merged: dict[tuple[str, ...], Column] = {}
    for path, sub in reversed(paths):
        o, v = F.col(_name("o", path)), F.col(_name("v", path))
        children = [f.name for f in sub.fields if isinstance(f.dataType, T.StructType)]

        over = F.transform_values(v, _replacer(path, children, merged)) if children else v
        keys = F.map_keys(v)
        kept = F.map_filter(o, lambda k, _: ~F.array_contains(keys, k))
        merged[path] = F.when(o.isNull(), over).otherwise(F.map_concat(kept, over))
    return first, second, merged[()]


def merge_original_document(df: DataFrame, *, keep_original: bool = True, value: str = "value", also: tuple[Column, ...] = ()) -> DataFrame:
    """One JSON document per message whose raw payload is a JSON object, behind the named columns ``also``.

    With ``keep_original`` the processed row (all non-envelope columns) is laid
    over the raw payload from the envelope, so undeclared, dropped or nulled fields
    keep their original values.  Without it the document is the processed row
    alone.  Key order and number spelling of the result are not preserved.
    """
    raw = payload_text(F.col(f"{ENVELOPE}.{value}"))
    cols = payload_columns(df)
    st = T.StructType([f for f in df.schema.fields if f.name in cols])
    row = F.struct(*[F.col(c) for c in cols])
    kept = df.where(is_json_object(raw))
    if not keep_original:
        return kept.select(*also, F.coalesce(F.to_json(row), F.lit("{}")).alias("document"))
    staged = kept.select(row.alias("_row"), raw.alias("_raw"), F.struct(F.lit(0), *also).alias("_also"))
    originals, overrides, merged = _merge_columns(F.col("_raw"), F.col("_row"), st)
    staged = staged.select("*", *originals).select("*", *overrides)
    return staged.select(*[F.col(f"_also.{c}") for c in staged.schema["_also"].dataType.names[1:]], F.to_json(merged).alias("document"))
