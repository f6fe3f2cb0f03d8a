"""Properties: blocked joins equal brute force, approximations stay in bounds, plans stay JVM-side."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from metrolens.operators import linkage
from metrolens.plans import metro, quality, rankings, workforce
from metrolens.sources.tables import read_table


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> float:
    n = max(len(a), len(b))
    return 100.0 if n == 0 else 100.0 * (1.0 - edit_distance(a, b) / n)


def random_names(seed: int, n: int) -> list[str]:
    """Invented place-like names: random syllables, some mutated copies, a non-ASCII letter."""
    rng = random.Random(seed)
    syll = ["ab", "or", "ville", "ton", "é", "lake", "ri", "x", "dale", "ford"]
    base = ["".join(rng.choice(syll) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    out = set(base)
    for b in base:
        s = list(b)
        for _ in range(rng.randint(0, 3)):
            op = rng.random()
            pos = rng.randrange(len(s) + 1)
            if op < 0.4 and s:
                s[min(pos, len(s) - 1)] = rng.choice("abcé")
            elif op < 0.7:
                s.insert(pos, rng.choice("xyz"))
            elif s:
                del s[min(pos, len(s) - 1)]
        out.add("".join(s) + rng.choice(["", "dale"]))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_substring_pairs_equal_all_pairs(spark, seed):
    names = random_names(seed, 60)
    states = {n: random.Random(n).choice(["A", "B", None]) for n in names}
    df = spark.createDataFrame([(n, states[n]) for n in names], "name string, state string")
    got = {(r["a"], r["b"]) for r in linkage.substring_pairs(df).collect()}

    def shares(a, b):
        need = max(5, len(b) // 2 + 1)
        return any(b[i:i + need] in a for i in range(0, len(b) - need + 1))
    want = {(a, b) for a in names for b in names if a != b and states[a] == states[b] and shares(a, b)}
    assert got == want


@pytest.mark.parametrize("seed,threshold", [(4, 90.0), (5, 75.0), (6, 60.0), (8, 40.0), (9, 10.0)])
def test_fuzzy_join_equals_brute_force(spark, seed, threshold):
    names = random_names(seed, 50)
    rng = random.Random(seed)
    left = [n for n in names if rng.random() < 0.5]
    right = [n for n in names if rng.random() < 0.6]
    ldf = spark.createDataFrame([(n,) for n in left], "name string")
    rdf = spark.createDataFrame([(n,) for n in right], "name string")
    got = {r["name"]: (r["matched_key"], r["score"])
           for r in linkage.fuzzy_join(ldf, rdf, "name", "name", threshold).collect()}
    for n in left:
        scored = sorted(((-ratio(n, m), m) for m in right if ratio(n, m) >= threshold))
        want = (scored[0][1], -scored[0][0]) if scored else (None, None)
        assert got[n][0] == want[0], (n, got[n], want)
        if want[1] is not None:
            assert got[n][1] == pytest.approx(want[1])


def test_closest_match_equals_brute_force(spark):
    names = random_names(7, 40)
    rng = random.Random(7)
    e = [n for n in names if rng.random() < 0.5]
    c = [n for n in names if rng.random() < 0.5]
    got = {r["name"]: (r["match"], r["score"]) for r in linkage.closest_match(
        spark.createDataFrame([(n,) for n in e], "name string"),
        spark.createDataFrame([(n,) for n in c], "name string")).collect()}

    def partial(x, y):
        s, l_ = (x, y) if len(x) <= len(y) else (y, x)
        if not s:
            return 100.0 if not l_ else 0.0
        return max(100.0 * (1 - edit_distance(s, l_[i:i + len(s)]) / len(s)) for i in range(len(l_) - len(s) + 1))
    for n in e:
        if n in c:
            assert got[n] == (None, None)
            continue
        scored = sorted((-partial(n, m), m) for m in c if partial(n, m) > 0)
        assert got[n][0] == (scored[0][1] if scored else None)


def test_connected_groups_on_a_chain(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "name string")
    edges = spark.createDataFrame([("g", "f"), ("f", "e"), ("e", "d"), ("b", "c")], "a string, b string")
    got = {r["name"]: r["group_id"] for r in linkage.connected_groups(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "d", "e": "d", "f": "d", "g": "d"}


def test_approx_quantiles_within_rank_error(spark):
    from tests.conftest import data_root
    history = workforce.metro_share_history_job(spark, f"{data_root()}/sf0.1")
    approx = {r["MetroSize"]: r for r in metro.share_quantiles(history).collect()}
    values = {}
    for r in history.filter("YF_Emp_Share IS NOT NULL").collect():
        values.setdefault(r["MetroSize"], []).append(r["YF_Emp_Share"])
    for size, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[size]["n"] == n
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == approx[size][col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


def test_approx_areas_within_five_percent(spark, sf001):
    extract = read_table(spark, sf001, "qwi_extract")
    approx = {r["state"]: r for r in quality.areas_by_state(extract).collect()}
    exact = {r["state"]: r for r in extract.groupBy(F.left("geography", F.lit(2)).alias("state")).agg(
        F.count_distinct("geography").alias("areas"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for s, r in exact.items():
        assert approx[s]["rows"] == r["rows"]
        assert abs(approx[s]["areas"] - r["areas"]) <= 0.05 * r["areas"]


def _panel_plans(spark, data_dir):
    inp = workforce.Inputs(spark, data_dir)
    panel = inp.panel()
    return {
        "metro_quarter_sums": workforce.metro_quarter_sums(panel, inp.periods(panel)),
        "share_history": workforce.share_history(panel, inp.sizes()),
        "education_mix": metro.education_mix(panel, inp.sizes()),
        "share_change": metro.share_change(panel),
    }


LAZY_JOBS = [quality.delivery_revisions_job, quality.quarter_gaps_job, rankings.substring_pairs_job,
             rankings.fuzzy_join_editions_job, rankings.fill_from_matches_job]


@pytest.mark.parametrize("which", ["metro_quarter_sums", "share_history", "education_mix", "share_change",
                                   *[j.__name__ for j in LAZY_JOBS]])
def test_plans_stay_in_the_jvm(spark, sf001, which, capsys):
    jobs = {j.__name__: j for j in LAZY_JOBS}
    df = jobs[which](spark, sf001) if which in jobs else _panel_plans(spark, sf001)[which]
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_panel_filters_reach_the_scan(spark, sf001, capsys):
    workforce.Inputs(spark, sf001).panel().explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(quarter,1)" in pushed[0] and "In(firmage_label" in pushed[0]


def test_runs_link_names_as_all_pairs_do(spark):
    """Filling, dropping and grouping through shared runs against a comparison of all pairs."""
    rng = random.Random(11)
    parts = ["Ash", "Birch", "Cedar", "Lakeside", "Oak", "é", "-"]
    names = {"".join(rng.choices(parts, k=rng.randint(1, 5))): rng.choice(["XX", "YY", None, ""]) for _ in range(120)}
    names["".join("abcdefghij"[i % 10] for i in range(80))] = "XX"
    names["Ash"], names[""] = "XX", "XX"
    ranks = {n: tuple(rng.choice([None, None, rng.randint(1, 9)]) for _ in "uv") for n in names}
    rows = spark.createDataFrame([(n, s, *ranks[n]) for n, s in names.items()], "name string, state string, u int, v int")

    def matches(a, b):
        need = max(5, len(b) // 2 + 1)
        return a != b and names[a] == names[b] and any(b[i:i + need] in a for i in range(len(b) - need + 1))

    pairs = [(a, b) for a in names for b in names if matches(a, b)]
    filled = {}
    for name in names:
        best = [max((b for a, b in pairs if a == name and ranks[b][v] is not None), default=None) for v in (0, 1)]
        gained = [ranks[name][v] is None and best[v] is not None for v in (0, 1)]
        filled[name] = (*[ranks[best[v]][v] if gained[v] else ranks[name][v] for v in (0, 1)], any(gained))
    given = {b for a, b in pairs if any(ranks[a][v] is None and ranks[b][v] is not None for v in (0, 1))}
    out = linkage.fill_from_matches(rows, ["u", "v"])
    assert {r["name"]: tuple(r)[1:] for r in out.collect()} == filled
    assert {r["name"] for r in linkage.drop_donors(out, rows, ["u", "v"]).collect()} == names.keys() - given

    group = {n: n for n in names}
    for _ in names:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = linkage.connected_groups(rows, linkage.run_links(rows)).collect()
    assert {r["name"]: r["group_id"] for r in found} == group


def test_a_common_ending_gives_links_in_line_with_the_names(spark):
    rows = spark.createDataFrame([(f"{i * 7919:X}-LakesideHarborTown", "XX") for i in range(2000)], "name string, state string")
    links = linkage.run_links(rows)
    assert links.count() < 5 * 2000  # there are nearly four million pairs
    assert linkage.connected_groups(rows, links).select("group_id").distinct().count() == 1
