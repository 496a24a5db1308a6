"""Published JSON: keys in order, bias sentinels, nulls kept, exact ids."""

from __future__ import annotations

import json
import math

from quotewise import jobs
from quotewise.plans.history_sql import METADATA_JSON_SQL
from quotewise.sinks.metadata import PUBLISHED_NAMES
from tests.conftest import data_dir, duck


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_metadata_json_matches_sql(spark):
    tables = data_dir("sf0.01")
    got = {r.line_id: r.json for r in jobs.metadata_json_sink_job(spark, tables).collect()}
    expected = dict(duck(tables).execute(METADATA_JSON_SQL).fetchall())
    assert got.keys() == expected.keys()
    keys = [k for _, k in PUBLISHED_NAMES]
    kinds = set()
    for line_id, text in got.items():
        g, e = json.loads(text), json.loads(expected[line_id])
        assert list(g) == keys
        assert all(_close(g[k], e[k]) for k in keys), (line_id, g, e)
        kinds.add((type(g["tradeBiasPastMonth"]).__name__, type(g["tradeBiasPastWeek"]).__name__))
    # every published form of the bias occurs: sentinel, text, ratio
    assert {"int", "str", "float"} <= {k for pair in kinds for k in pair}
