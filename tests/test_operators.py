"""Range sums and group numbering against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quotewise.functions.periods import PERIODS
from quotewise.operators.numbering import number_within_groups
from quotewise.operators.range_sums import RangeSum, range_sums


def _period_bounds(spark, dates):
    d = F.col("as_of")
    cols = []
    for p, (s, e) in PERIODS.items():
        cols += [s(d).alias(f"{p}_s"), e(d).alias(f"{p}_e")]
    df = spark.createDataFrame([(x,) for x in dates], "as_of date").select("as_of", *cols)
    return {r.as_of: {p: (r[f"{p}_s"], r[f"{p}_e"]) for p in PERIODS} for r in df.collect()}


def test_range_sums_match_brute_force(spark):
    rng = random.Random(11)
    start = dt.date(2022, 11, 1)
    facts = []
    for _ in range(3000):
        k = rng.choice(["hot"] * 6 + ["a", "b", "c", None])
        day = start + dt.timedelta(days=rng.randrange(800))
        qty = rng.choice([None, 0, 1, 5, 50_000])
        facts.append((k, day, qty))
    points = [(rng.choice(["hot", "a", "b", "zzz", None]), start + dt.timedelta(days=rng.randrange(-30, 850))) for _ in range(300)]
    fdf = spark.createDataFrame(facts, "k string, trade_date date, qty bigint")
    pdf = spark.createDataFrame(points + points[:20], "k string, as_of date")
    outs = [RangeSum(f"v_{p}", "qty", p) for p in PERIODS]
    got = {(r.k, r.as_of): r for r in range_sums(fdf, pdf, ["k"], outs).collect()}
    bounds = _period_bounds(spark, sorted({d for _, d in points}))
    expected_keys = {(k, d) for k, d in points if k is not None}
    assert set(got) == expected_keys
    for k, d in expected_keys:
        for p in PERIODS:
            s, e = bounds[d][p]
            want = sum(q or 0 for fk, fd, q in facts if fk == k and s <= fd <= e)
            assert got[(k, d)][f"v_{p}"] == want, (k, d, p)


def test_numbering_matches_sorted_order(spark):
    rng = random.Random(5)
    rows = []
    for i in range(2000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        rows.append((i, g, rng.randrange(50)))
    df = spark.createDataFrame(rows, "id bigint, g string, t int")
    got = {r.id: r.n for r in number_within_groups(df, ["g"], [F.col("t"), F.col("id")], partitions=7).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((t, i) for i, gg, t in rows if gg == g)
        expected.update({i: n for n, (_, i) in enumerate(members, start=1)})
    assert got == expected


def test_numbering_whole_table(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id bigint, t bigint")
    got = [r.id for r in number_within_groups(df, [], [F.col("t"), F.col("id")], name="pos", partitions=5).orderBy("pos").collect()]
    assert got == [i for _, i in sorted(((i * 7919) % 1000, i) for i in range(1000))]


def test_components_converge_on_a_long_chain(spark):
    from quotewise.plans.components import trading_components

    # made-up chain c0 - t0 - c1 - t1 - ... needs many rounds; plus a separate pair
    n = 12
    rows = [(i, 1000 + i) for i in range(n)] + [(i + 1, 1000 + i) for i in range(n)] + [(500, 2000)]
    trades = spark.createDataFrame([(c * 7 % 13 + 100 * (c == 500), t) for c, t in rows], "customer_id bigint, trader_id bigint")
    got = {(r.node_type, r.node_id): r.component_id for r in trading_components(trades).collect()}
    mapped = {c: c * 7 % 13 + 100 * (c == 500) for c in list(range(n + 1)) + [500]}
    chain_min = min(mapped[c] for c in range(n + 1))
    for c in range(n + 1):
        assert got[("customer", mapped[c])] == chain_min
    for i in range(n):
        assert got[("trader", 1000 + i)] == chain_min
    assert got[("trader", 2000)] == got[("customer", mapped[500])] == mapped[500]
