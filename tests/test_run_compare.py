"""Run comparison before promotion, against a brute-force computation in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from slatework.plans import reports
from slatework.sources.tables import pick_log, run_manifests


def brute_force(manifests, picks):
    last = {}
    for m in manifests:
        if m.run_id not in last or m.write_seq > last[m.run_id].write_seq:
            last[m.run_id] = m
    by_slate = defaultdict(list)
    for m in last.values():
        if m.season is not None and m.week is not None:
            by_slate[(m.season, m.week)].append((m.started_at, m.run_id))
    per_run_game = defaultdict(list)
    for p in picks:
        per_run_game[(p.run_id, p.game_id)].append(p)
    games_of = defaultdict(set)
    for run_id, game_id in per_run_game:
        games_of[run_id].add(game_id)
    out = {}
    for slate, runs in by_slate.items():
        if len(runs) < 2:
            continue
        runs.sort(reverse=True)
        cand, inc = runs[0][1], runs[1][1]
        cg, ig = games_of[cand], games_of[inc]
        common = cg & ig

        def avg(rows, field):
            return sum(getattr(r, field) for r in rows) / len(rows)

        changed = sum(
            1 for g in common
            if max(r.grade for r in per_run_game[(cand, g)]) != max(r.grade for r in per_run_game[(inc, g)])
        )
        ev_changes = [avg(per_run_game[(cand, g)], "ev_percent") - avg(per_run_game[(inc, g)], "ev_percent") for g in common]
        stake = sum(r.stake_units for g in cg for r in per_run_game[(cand, g)]) - sum(
            r.stake_units for g in ig for r in per_run_game[(inc, g)]
        )
        out[slate] = dict(
            candidate_run=cand, incumbent_run=inc,
            candidate_picks=sum(len(per_run_game[(cand, g)]) for g in cg),
            incumbent_picks=sum(len(per_run_game[(inc, g)]) for g in ig),
            common_games=len(common), only_candidate_games=len(cg - ig), only_incumbent_games=len(ig - cg),
            changed_grades=changed,
            mean_ev_change=sum(ev_changes) / len(ev_changes) if ev_changes else None,
            stake_change=stake,
        )
    return out


def test_run_compare_matches_brute_force(spark, tables_root):
    for sample in ("sf0.001", "odd"):
        tables = f"{tables_root}/{sample}"
        expected = brute_force(run_manifests(spark, tables).collect(), pick_log(spark, tables).collect())
        got = {(r.season, r.week): r for r in reports.run_promote_compare(spark, tables).collect()}
        assert set(got) == set(expected), sample
        for slate, want in expected.items():
            row = got[slate].asDict()
            for key, value in want.items():
                if isinstance(value, float):
                    assert row[key] == pytest.approx(value, rel=1e-9, abs=1e-9), (sample, slate, key)
                else:
                    assert row[key] == value, (sample, slate, key)


def test_two_explicit_runs_compare_game_by_game(spark):
    schema = "run_id string, game_id string, model_prob double, ev_percent double, stake_units double, grade string"
    cand = spark.createDataFrame([("c", "g1", 0.6, 5.0, 1.0, "A"), ("c", "g2", 0.5, 0.5, 1.0, "C")], schema)
    inc = spark.createDataFrame([("i", "g1", 0.55, 2.0, 1.0, "B"), ("i", "g3", 0.5, 0.0, 1.0, "C")], schema)
    from slatework.operators.picks import compare_run_picks

    rows = {r.game_id: r for r in compare_run_picks(cand, inc).collect()}
    assert set(rows) == {"g1", "g2", "g3"}
    assert (rows["g1"].candidate_grade, rows["g1"].incumbent_grade) == ("A", "B")
    assert rows["g2"].incumbent_picks is None and rows["g3"].candidate_picks is None
