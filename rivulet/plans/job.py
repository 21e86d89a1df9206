"""Declared jobs: read named flows, apply input SQL and ordered steps, write outputs.

A job is a plain dict (from YAML or Python)::

    conf:        {spark.*, kafka.*, es.* settings; duration: trigger interval in ms}
    in:          [{nom, type, path?, format?, schema?, filtreSQL?: {all | select, where},
                   topic?, startingOffsets?, index?, request?}]
    operations:  [{input_source, processors: ["append a b c", ...], output_source?}]
    out:         [{nom, type, from: [flows], topic?, index?, keepOriginal?, key?, path?, format?}]

Input types: FILE, FOLDER, PARQUET, TEXT, TEXT_STREAM, ELASTICSEARCH, KAFKA,
KAFKA_STREAM.  Output types: FILE (or FOLDER), PARQUET, KAFKA, KAFKA_STREAM,
ELASTICSEARCH.  For topic and index endpoints, ``path`` replays from (or exports
to) files instead of a live broker or index.

Every step is a DataFrame function, so a job is one lazy plan per sink; the only
actions are schema inference, model fitting and the writes themselves.  Flows
written to several outputs are persisted so they are computed once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from rivulet.functions import columns as C
from rivulet.functions.messages import (
    ENVELOPE,
    decode_json_inferred,
    decode_json_schema,
    encode_messages,
    encode_messages_keyed,
    encode_messages_with_key,
    infer_payload_schema_counted,
    is_json_object,
    merge_original_document,
    payload_columns,
    payload_text,
    strip_envelope,
)
from rivulet.functions.records import SchemaRegistry, parse_avsc
from rivulet.operators import joins as J
from rivulet.operators import transforms as X
from rivulet.session import await_queries, checkpoint_root
from rivulet.sinks.files import write_files
from rivulet.sinks.search import index_folder, write_documents, write_index
from rivulet.sinks.topics import start_topic_stream, write_topic
from rivulet.sources import files as S
from rivulet.sources.search import read_search_index
from rivulet.sources.topics import read_topic, read_topic_stream
from rivulet.streaming.changelog import next_batch, total, write_batch, write_count

log = logging.getLogger(__name__)

TOP_KEYS = {"conf", "in", "operations", "out", "schemas"}
IN_KEYS = {"nom", "type", "path", "format", "schema", "filtreSQL", "topic", "startingOffsets", "index", "request",
           "ipBrokers"}
FILTER_KEYS = {"all", "select", "where"}
OP_KEYS = {"input_source", "processors", "output_source"}
OUT_KEYS = {"nom", "type", "from", "topic", "index", "keepOriginal", "key", "path", "format", "ipBrokers"}
IN_TYPES = {"FILE", "FOLDER", "PARQUET", "TEXT", "TEXT_STREAM", "ELASTICSEARCH", "KAFKA", "KAFKA_STREAM"}
OUT_TYPES = {"FILE", "FOLDER", "PARQUET", "KAFKA", "KAFKA_STREAM", "ELASTICSEARCH"}
DEFAULT_CONF = {"kafka.bootstrap.servers": "localhost:9092", "es.nodes": "localhost:9200", "duration": "500"}


class JobError(RuntimeError):
    """A job stage failed; the message names the flow and the step."""


# --- user steps ------------------------------------------------------------------

SingleStep = Callable[..., DataFrame]
MultiStep = Callable[..., "DataFrame | dict[str, DataFrame]"]
_SINGLE: dict[str, SingleStep] = {}
_MULTI: dict[str, MultiStep] = {}


def register_step(name: str, fn: Callable, *, multi: bool = False) -> Callable:
    """Make a table function callable from a job by name.

    A single-flow step is ``fn(df, *args) -> DataFrame``.  A multi-flow step is
    ``fn(flows, *args) -> DataFrame | dict``: it sees every current flow by name and
    returns the operation's result, or a dict of flows to (re)bind.
    """
    (_MULTI if multi else _SINGLE)[name] = fn
    return fn


def step(name: str, *, multi: bool = False):
    """Decorator form of :func:`register_step`."""
    return lambda fn: register_step(name, fn, multi=multi)


# --- result -------------------------------------------------------------------------

@dataclass
class JobResult:
    flows: dict[str, DataFrame]
    written: list[dict] = field(default_factory=list)
    streams: list = field(default_factory=list)
    observations: dict[str, Observation] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)
    counters: dict[str, tuple[SparkSession, str]] = field(default_factory=dict)

    def await_streams(self) -> None:
        """Wait for every streaming output; the first that fails raises here, even while others run."""
        try:
            await_queries(self.streams)
        except StreamingQueryException as e:
            failed = [q.name for q in self.streams if q.exception()]
            raise JobError(f"output {', '.join(failed)}: {e}") from e
        self.metrics |= self.skipped()

    def skipped(self) -> dict[str, int]:
        """Payloads that streaming index outputs have skipped so far, over all runs with the same checkpoint.

        May be called while the outputs run.
        """
        return {name: total(spark, folder) for name, (spark, folder) in self.counters.items()}


# --- runner -------------------------------------------------------------------------

def _join(prefix: str, *parts: str) -> str:
    out = prefix
    for p in parts:
        out = out + p if (not out or out.endswith("/")) else f"{out}/{p}"
    return out


def _struct(schema: StructType | str) -> StructType:
    """A declared record, or a DDL string such as ``a STRING, b BIGINT``."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _check_keys(kind: str, item: dict, allowed: set[str]) -> None:
    unknown = set(item) - allowed
    if unknown:
        raise JobError(f"{kind} {item.get('nom') or item.get('input_source') or ''}: unknown keys {sorted(unknown)}")


class Job:
    """One run of a declared job description."""

    def __init__(self, spark: SparkSession, spec: dict, input_prefix: str = "", output_prefix: str = "",
                 *, registry: SchemaRegistry | None = None, overrides: dict | None = None,
                 checkpoint_dir: str | None = None):
        _check_keys("job", spec, TOP_KEYS)
        self.spark = spark
        self.spec = spec
        self.input_prefix = input_prefix
        self.output_prefix = output_prefix
        self.registry = registry or SchemaRegistry()
        for text in spec.get("schemas") or []:
            self.registry.records.update(parse_avsc(text))
        self.conf = {**DEFAULT_CONF, **{k: str(v) for k, v in (spec.get("conf") or {}).items()}, **(overrides or {})}
        self.checkpoint_dir = checkpoint_dir or _join(checkpoint_root(spark), "rivulet-checkpoints")
        self.flows: dict[str, DataFrame] = {}
        self.observations: dict[str, Observation] = {}
        self.metrics: dict[str, int] = {}
        # flows whose values change when recomputed (ids, processing time)
        self.volatile: set[str] = set()

    # settings
    def _apply_conf(self) -> None:
        for k, v in self.conf.items():
            if k.startswith("spark."):
                try:
                    self.spark.conf.set(k, v)
                except Exception as e:  # static settings belong to spark-submit
                    log.warning("setting %s not applied at run time: %s", k, e)

    def trigger(self) -> dict:
        if str(self.conf.get("trigger", "")).lower() == "availablenow":
            return {"availableNow": True}
        return {"processingTime": f"{int(self.conf['duration'])} milliseconds"}

    # inputs
    def _schema(self, name: str | None):
        if not name:
            return None
        if name in self.registry.records:
            return self.registry.record(name)
        return name  # a DDL string

    def _read(self, item: dict) -> DataFrame:
        t = item.get("type", "OTHER")
        name = item.get("nom", "")
        path = item.get("path") or _join(self.input_prefix, name)
        fmt = (item.get("format") or "json").lower()
        schema = self._schema(item.get("schema"))
        if t not in IN_TYPES:
            raise JobError(f"input {name}: unsupported type {t}")
        if t in ("FILE", "FOLDER"):
            if fmt == "csv":
                return S.read_csv(self.spark, path, schema)
            return S.read_json(self.spark, path, schema) if t == "FILE" else S.read_json_folder(self.spark, path, schema)
        if t == "PARQUET":
            return S.read_parquet(self.spark, path)
        if t == "TEXT":
            return S.read_text_lines(self.spark, path)
        if t == "TEXT_STREAM":
            return S.read_text_stream(self.spark, path)
        if t == "ELASTICSEARCH":
            return read_search_index(self.spark, item["index"], item.get("request"), conf=self._endpoint_conf(item),
                                     export_path=item.get("path"))
        topic = item.get("topic") or name
        export = item.get("path")
        if t == "KAFKA":
            msgs = read_topic(self.spark, topic, conf=self._endpoint_conf(item), export_path=export)
            if schema is not None:
                return decode_json_schema(msgs, _struct(schema), keep_envelope=True)
            ddl, skipped = infer_payload_schema_counted(msgs)
            self.metrics[f"{name}.skipped_payloads"] = skipped
            log.warning("input %s: %d payloads are null or not JSON objects and give no row", name, skipped)
            return decode_json_inferred(msgs, schema=ddl)
        # a stream is typed by its declared record: named, else the topic's, else one named like the topic
        schema = schema or self.registry.for_topic(topic) or self.registry.records.get(topic)
        if schema is None:
            raise JobError(f"input {name}: a streaming topic needs a declared schema")
        msgs = read_topic_stream(self.spark, topic, starting_offsets=item.get("startingOffsets", "earliest"),
                                 conf=self._endpoint_conf(item), export_path=export)
        return decode_json_schema(msgs, _struct(schema), keep_envelope=True)

    def _endpoint_conf(self, item: dict) -> dict:
        conf = dict(self.conf)
        if item.get("ipBrokers"):
            conf["kafka.bootstrap.servers"] = item["ipBrokers"]
        return conf

    def read_inputs(self) -> None:
        raw = {}
        for item in self.spec.get("in") or []:
            _check_keys("input", item, IN_KEYS)
            name = item.get("nom", "")
            try:
                raw[name] = self._read(item)
            except JobError:
                raise
            except Exception as e:
                raise JobError(f"input {name}: read failed: {e}") from e
        self.flows = dict(raw)
        for item in self.spec.get("in") or []:
            f = item.get("filtreSQL") or {}
            _check_keys("filtreSQL of", {**f, "nom": item.get("nom")}, FILTER_KEYS | {"nom"})
            if f:
                name = item.get("nom", "")
                try:
                    self.flows[name] = X.apply_input_filter(self.spark, raw, name, f.get("all"), f.get("select"),
                                                            f.get("where"))
                except Exception as e:
                    raise JobError(f"input {name}: input SQL failed: {e}") from e

    # steps
    def _single(self, df: DataFrame, words: list[str], line: str) -> DataFrame:
        cmd, args = words[0], words[1:]
        if cmd == "append":
            return C.append_columns(df, args[0], args[1], args[2] if len(args) > 2 else None)
        if cmd == "split":
            return C.split_column(df, args[0], args[1], args[2])
        if cmd == "stringToDate":
            return C.string_to_date(df, args[0], args[1], *(args[2:3]))
        if cmd == "addTimeStamp":
            return C.add_timestamp(df, args[0], pretty=len(args) > 1 and args[1] == "pretty")
        if cmd == "addUID":
            return C.add_uid(df, args[0])
        if cmd == "drop":
            return X.drop_column(df, *args)
        if cmd == "orderBy":
            return X.order_by(df, args[0])
        if cmd == "SQL":
            _, view, query = line.split(maxsplit=2)
            return X.step_sql(self.spark, df, view, query)
        if cmd == "joinIn":
            index, count = words[1], words[2]
            n_keys = 1 if count == "1" else 2
            parts = line.split(maxsplit=3 + n_keys)
            keys = parts[3:3 + n_keys]
            request = parts[3 + n_keys] if len(parts) > 3 + n_keys else None
            hits = read_search_index(self.spark, index, request, conf=self.conf,
                                     export_path=self.conf.get("rivulet.index.export"))
            return J.lookup_join(df, hits, keys[0], keys[1] if len(keys) > 1 else None)
        if cmd == "collaborativeFiltering":
            from rivulet.operators.recommend import collaborative_filtering
            if df.isStreaming:
                raise ValueError("collaborativeFiltering needs a bounded flow")
            return collaborative_filtering(df).predictions
        if cmd in _SINGLE:
            return _SINGLE[cmd](df, *args)
        raise ValueError(f"unknown step {cmd!r}")

    def _multi(self, words: list[str]) -> DataFrame | dict:
        cmd, args = words[1], words[2:]
        if cmd == "join":
            if len(args) == 3:
                return J.join_same_key(self.flows[args[0]], self.flows[args[1]], args[2])
            if len(args) == 4:
                return J.join_two_keys(self.flows[args[0]], self.flows[args[1]], args[2], args[3])
            raise ValueError("join takes: left right key [right_key]")
        if cmd in _MULTI:
            return _MULTI[cmd](dict(self.flows), *args)
        raise ValueError(f"unknown multi-flow step {cmd!r}")

    def run_operations(self) -> None:
        for op in self.spec.get("operations") or []:
            _check_keys("operation", op, OP_KEYS)
            src = op.get("input_source", "")
            dst = op.get("output_source") or src
            if src not in self.flows:
                raise JobError(f"operation on {src}: no such flow")
            current = self.flows[src]
            for line in op.get("processors") or []:
                words = line.split()
                try:
                    if words[0] == "multi_sources":
                        res = self._multi(words)
                        if isinstance(res, dict):
                            self.flows.update(res)
                            current = res.get(dst, current)
                        else:
                            current = res
                    else:
                        current = self._single(current, words, line)
                        if words[0] in ("addUID", "addTimeStamp"):
                            self.volatile.add(dst)
                except Exception as e:
                    raise JobError(f"flow {src}, step '{line}': {e}") from e
                self.flows[dst] = current

    # outputs
    def _documents(self, df: DataFrame, key: str | None, keep_original: bool | None = None) -> DataFrame:
        """Rows as ``document`` JSON, behind their ``doc_id`` if there is a key expression.

        A ``keep_original`` that isn't None lays them over their raw payloads or not; None takes the rows as they are.
        """
        ids = (F.expr(key).cast("string").alias("doc_id"),) if key else ()
        if ENVELOPE in df.columns and keep_original is not None:
            return merge_original_document(df, keep_original=keep_original, also=ids)
        fields = F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload_columns(df)]))
        return df.select(*ids, F.coalesce(fields, F.lit("{}")).alias("document"))

    def write_outputs(self) -> JobResult:
        result = JobResult(self.flows, observations=self.observations, metrics=self.metrics)
        uses: dict[str, int] = {}
        for out in self.spec.get("out") or []:
            for f in out.get("from") or []:
                uses[f] = uses.get(f, 0) + 1
        persisted = []
        for name, n in uses.items():
            df = self.flows.get(name)
            if df is None or n < 2 or df.isStreaming:
                continue
            if name in self.volatile:
                # ids and timestamps must agree across outputs even if an executor
                # is lost: write the flow once to the checkpoint folder
                self.flows[name] = df.checkpoint(eager=True)
            else:
                persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        try:
            for out in self.spec.get("out") or []:
                _check_keys("output", out, OUT_KEYS)
                for flow in out.get("from") or []:
                    try:
                        self._write_one(out, flow, result)
                    except JobError:
                        raise
                    except Exception as e:
                        raise JobError(f"output {out.get('nom')}, flow {flow}: {e}") from e
        finally:
            if not any(q.isActive for q in result.streams):
                for df in persisted:
                    df.unpersist()
        return result

    def _write_one(self, out: dict, flow: str, result: JobResult) -> None:
        t = out.get("type", "OTHER")
        name = out.get("nom", "")
        if flow not in self.flows:
            raise JobError(f"output {name}: no such flow {flow}")
        df = self.flows[flow]
        ck = _join(self.checkpoint_dir, name, flow)
        if t not in OUT_TYPES:
            raise JobError(f"output {name}: unsupported type {t}")
        if t in ("FILE", "FOLDER", "PARQUET"):
            fmt = "parquet" if t == "PARQUET" else (out.get("format") or "json").lower()
            path = _join(out.get("path") or _join(self.output_prefix, name), flow)
            q = write_files(df, path, fmt, checkpoint=ck, trigger=self.trigger())
            if q is not None:
                result.streams.append(q)
            result.written.append({"output": name, "flow": flow, "path": path, "format": fmt})
            return
        if t in ("KAFKA", "KAFKA_STREAM"):
            topic = out.get("topic") or name
            keyed = ENVELOPE in df.columns and "key" in df.schema[ENVELOPE].dataType.names
            if out.get("key"):
                if out["key"] not in df.columns:
                    raise JobError(f"output {name}: no key column {out['key']} in flow {flow}")
                msgs = encode_messages_with_key(df, topic, out["key"])
            else:
                msgs = encode_messages_keyed(df, topic) if keyed else encode_messages(df, topic)
            conf = self._endpoint_conf(out)
            if msgs.isStreaming:
                result.streams.append(start_topic_stream(msgs, topic, ck, conf=conf, export_dir=out.get("path"),
                                                         trigger=self.trigger(), query_name=f"{name}.{flow}"))
            else:
                write_topic(msgs, topic, conf=conf, export_dir=out.get("path"))
            result.written.append({"output": name, "flow": flow, "topic": topic})
            return
        index = out["index"]
        if not df.isStreaming:
            if out.get("key"):
                number = next_batch(self.spark, index_folder(out["path"], index)) if out.get("path") else 0
                write_documents(self._documents(df, out["key"]), index, number, conf=self.conf, export_dir=out.get("path"))
            else:
                write_index(strip_envelope(df), index, conf=self.conf, export_dir=out.get("path"))
            result.written.append({"output": name, "flow": flow, "index": index})
            return
        keep = out.get("keepOriginal", True)
        counts, wrapped = f"{ck}-skipped", ENVELOPE in df.columns
        export, conf, key = out.get("path"), self.conf, out.get("key")

        def bulk(batch: DataFrame, batch_id: int) -> None:
            seen = Observation()
            if wrapped:
                raw = payload_text(F.col(f"{ENVELOPE}.value"))
                batch = batch.observe(seen, F.count_if(~F.coalesce(is_json_object(raw), F.lit(False))).alias("skipped"))
            documents = self._documents(batch, key, keep)
            if key:
                write_documents(documents, index, batch_id, conf=conf, export_dir=export)
            elif export:
                write_batch(documents, batch_id, index_folder(export, index))
            else:
                write_index(documents, index, conf=conf, json_documents=True)
            if wrapped:
                write_count(batch.sparkSession, counts, batch_id, seen.get["skipped"])

        if wrapped:
            result.counters[f"{name}.{flow}.skipped.skipped"] = (self.spark, counts)
        q = (df.writeStream.foreachBatch(bulk).option("checkpointLocation", ck).trigger(**self.trigger())
             .queryName(f"{name}.{flow}").start())
        result.streams.append(q)
        result.written.append({"output": name, "flow": flow, "index": index})

    def run(self) -> JobResult:
        self._apply_conf()
        self.read_inputs()
        self.run_operations()
        return self.write_outputs()


def run_job(spark: SparkSession, spec: dict, input_prefix: str = "", output_prefix: str = "", **kw) -> JobResult:
    """Run a declared job; streaming outputs are started and returned in the result."""
    return Job(spark, spec, input_prefix, output_prefix, **kw).run()


def load_job(text: str) -> dict:
    """A job description from YAML (or JSON) text."""
    import yaml

    spec = yaml.safe_load(text)
    if not isinstance(spec, dict):
        raise JobError("a job description is a mapping with keys in, operations and out")
    return spec
