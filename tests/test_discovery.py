"""Sectors from authors, and phases of growth, against plain versions on rows made up for the tests."""

from itertools import combinations
from math import log

import numpy as np
import pytest

from uptake.operators import phases, propagation


def solved(links, known):
    """Weights by solving the linear system at once."""
    sectors, repos = sorted(set(known.values())), sorted({r for _, r in links})
    authors = {a: [r for b, r in links if a == b] for a, _ in links}
    mean = np.zeros((len(repos), len(repos)))
    for i, repo in enumerate(repos):
        own = [a for a, own in authors.items() if repo in own]
        for a in own:
            for other in authors[a]:
                mean[i, repos.index(other)] += 1 / len(own) / len(authors[a])
    fixed = np.array([[known.get(r) == s for s in sectors] for r in repos], float)
    is_open = np.array([r not in known for r in repos])
    system = np.eye(is_open.sum()) - mean[np.ix_(is_open, is_open)]
    found = np.linalg.lstsq(system, mean[np.ix_(is_open, ~is_open)] @ fixed[~is_open], rcond=None)[0]
    return {(r, s): w for r, row in zip(np.array(repos)[is_open], found) for s, w in zip(sectors, row) if w > 1e-9}


def random_graph():
    draw = np.random.default_rng(3)
    links = {(f"p{draw.integers(40)}", f"r{draw.zipf(1.5) % 60}") for _ in range(150)}
    return links, {f"r{i}": ("51", "54", "62")[i % 3] for i in range(0, 60, 7)}


CHAIN = {(f"p{i}", f"r{i + j}") for i in range(25) for j in (0, 1)} | {("alone", "island"), ("alone", "islet")}


@pytest.mark.parametrize(("links", "known"), [random_graph(), (CHAIN, {"r0": "54", "r25": "51"})], ids=["random", "chain"])
def test_sector_weights_solve_the_system(spark, links, known):
    rows = propagation.spread_sectors(spark.createDataFrame(sorted(links), "author string, nwo string"),
                                      spark.createDataFrame(sorted(known.items()), "nwo string, sector string")).collect()
    got, want = {(r.nwo, r.sector): r.weight for r in rows if r.weight > 1e-9}, solved(links, known)
    assert got.keys() == want.keys() and "island" not in {nwo for nwo, _ in got}
    assert max(abs(got[at] - want[at]) for at in want) < 1e-7


def test_steps_send_authors_to_blocks_and_not_along_links(spark, monkeypatch):
    links = {(author, repo) for author, repos in {"a": "ux", "b": "xy", "c": "yzv"}.items() for repo in repos}
    known, steps, write = {"u": "51", "v": "54"}, [], propagation.materialize

    def noted(df, root):
        if "image" in df.columns:
            steps.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, root)

    monkeypatch.setattr(propagation, "materialize", noted)
    monkeypatch.setattr(propagation, "BLOCK_LINKS", 2, raising=False)
    rows = propagation.spread_sectors(spark.createDataFrame(sorted(links), "author string, nwo string"),
                                      spark.createDataFrame(sorted(known.items()), "nwo string, sector string")).collect()
    want = solved(links, known)
    assert {(r.nwo, r.sector): pytest.approx(r.weight, abs=1e-7) for r in rows if r.weight > 1e-9} == want
    # neither joined nor grouped by repository
    assert steps and not any("nwo" in plan for plan in steps)


def test_cuts_equal_the_best_of_all():
    draw = np.random.default_rng(8)
    for n in [1, 2, 5, 6, 7, 9, 12, 14]:
        for _ in range(4):
            values = 2 * np.sqrt(draw.poisson(draw.integers(1, 30), n).cumsum() % draw.integers(5, 90) + 0.375)
            penalty, found = draw.uniform(0, 3) * log(n), []
            for k in range(n // 3 if n >= 6 else 1):
                for cuts in combinations(range(1, n), k):
                    ends = [0, *cuts, n]
                    if n < 6 or min(np.diff(ends)) >= 3:
                        error = sum(phases.line_fit(values[i:j])[1] for i, j in zip(ends, ends[1:]))
                        found.append((error + penalty * k, k, cuts))
            least = min(found)[0]
            assert phases.best_cuts(values, penalty) == [0, *min(f[1:] for f in found if f[0] <= least + 1e-9)[1]]


def test_phases_cover_each_series(spark):
    months = [f"{2024 + i // 12}-{i % 12 + 1:02d}" for i in range(18)]
    counts = [4] * 9 + [20 * i for i in range(1, 10)]
    growth = spark.createDataFrame([("x", "54", m, n) for m, n in zip(months, counts)] + [("x", "51", "2024-01", 3), ("y", None, "2024-01", 0)],
                                   "agent string, code string, month string, new_repos long")
    rows = {(r.agent, r.code, r.phase): r for r in phases.adoption_turning_points(growth).collect()}
    first, second = rows["x", "54", 1], rows["x", "54", 2]
    assert (first.first_month, first.last_month, first.new_repos) == ("2024-01", "2024-09", 36) and abs(first.slope) < 1e-9
    assert (second.first_month, second.last_month, second.new_repos) == ("2024-10", "2025-06", 900) and second.slope > 1
    assert rows["x", "51", 1].slope is None and rows["y", None, 1].new_repos == 0
