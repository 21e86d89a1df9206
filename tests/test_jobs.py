import datetime as dt
import json
import os
import re

import pytest

from rivulet.operators import transforms as X
from rivulet.functions.messages import decode_json_inferred
from rivulet.plans.job import JobError, run_job
from tests.oracle import assert_same


def test_input_select_matches_sql(spark, tables):
    assert_same(X.run_input_select(spark, tables), tables, X.INPUT_SELECT_SQL)


def test_step_sql_matches_sql(spark, tables):
    assert_same(X.run_step_sql(spark, tables), tables, X.STEP_SQL_SQL)


def _leaves(doc, prefix=""):
    for k, v in doc.items():
        p = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield from _leaves(v, p)
        elif v is not None:
            yield p


def _write_json(spark, tables, root, name):
    spark.read.parquet(f"{tables}/{name}.parquet").write.json(f"{root}/{name}")


def test_errors_name_flow_and_step(spark, tables):
    spec = {"in": [{"nom": "p", "type": "PARQUET", "path": f"{tables}/visitor_profiles.parquet"}],
            "operations": [{"input_source": "p", "processors": ["append no_such_column email"]}]}
    with pytest.raises(JobError, match=r"flow p, step 'append no_such_column email'"):
        run_job(spark, spec)
    with pytest.raises(JobError, match="unknown keys"):
        run_job(spark, {"in": [{"nom": "p", "type": "PARQUET", "nom_source": "x"}]})
    with pytest.raises(JobError, match="unsupported type"):
        run_job(spark, {"in": [{"nom": "p", "type": "OTHER"}]})


def _landed_view(value):
    """The columns of one landed line, or None if it is no JSON object."""
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None

    def text(*path):
        at = doc
        for p in path:
            at = at.get(p) if isinstance(at, dict) else None
        return at if isinstance(at, str) else None

    def both(a, b):
        return None if a is None or b is None else a + b

    date = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d(?::?\d\d)?)?", (text("page", "date") or "").strip(" "))
    try:
        at = dt.datetime.fromisoformat(f"{date[1]}T{date[2]}{date[3] or 'Z'}").astimezone(dt.timezone.utc) if date else None
    except ValueError:
        at = None
    lists = [None if text("page", c) is None else text("page", c).split("|") for c in ("product", "product_category", "language")]
    return (text("session", "session_id"), text("visit", "visitor_id"), both(text("page", "site"), text("page", "url")),
            both(text("session", "referrer", "domain"), text("session", "referrer", "page")),
            at and (at + dt.timedelta(hours=1)).replace(tzinfo=None), *lists, value)


def test_inferred_fields_may_be_named_like_types(spark):
    rows = [('{"VOID": 1, "VARIANT": {"OBJECT": null, "DECIMAL(3,0)": 5, "a b:VOID": [1.5]}, "m": 1}',), ('{"m": "t"}',)]
    df = decode_json_inferred(spark.createDataFrame(rows, "value string"))
    assert dict(df.dtypes) == {"VARIANT": "struct<DECIMAL(3,0):bigint,OBJECT:string,a b:VOID:array<double>>", "VOID": "bigint", "m": "string"}
    assert tuple(df.where("VOID is not null").first()) == ((5, None, [1.5]), 1, "1")
