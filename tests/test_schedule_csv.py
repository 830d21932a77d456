"""Schedule CSV parsing by header name, checked against Python's csv module.

The csv module reads the same RFC 4180 dialect, so parsing each file with it
and matching columns by header gives the exact expected rows.
"""

from __future__ import annotations

import csv
from collections import Counter

from pyspark.sql import functions as F

from compare import _norm
from slatework import schemas as S
from slatework.plans.ingest import ScheduleLanding
from slatework.sources.schedule_csv import parse_schedule_lines
from slatework.sources.tables import schedule_files


def brute_force(lines: list[tuple[str, int, str]]) -> Counter:
    """Expected typed rows: per file, header from line 1, empty lines skipped."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, no, text in lines:
        files.setdefault(name, []).append((no, text))
    out = Counter()
    for name, rows in files.items():
        rows.sort()
        header = next(csv.reader([rows[0][1]])) if rows and rows[0][0] == 1 else None
        if header is None:
            continue
        for no, text in rows[1:]:
            if text == "":
                continue
            fields = next(csv.reader([text]))
            values = []
            for col in S.GAME_COLUMNS:
                pos = header.index(col) if col in header else -1
                v = fields[pos] if 0 <= pos < len(fields) else None
                v = None if v == "" else v
                if col in ("season", "week") and v is not None:
                    t = v.strip(" ")
                    v = int(t) if t.lstrip("+-").isdigit() else None
                values.append(v)
            out[tuple(_norm(x) for x in (*values, name, no))] += 1
    return out


# Made-up landed files for the test: reordered header, an extra column,
# quoted commas and quotes, empty lines and dirty season and week text.
SAMPLE_LINES = [
    ("a.csv", 1, "venue,kickoff_utc_iso,away,home,week,season,game_id,broadcast"),
    ("a.csv", 2, '"Field, North",2025-09-21T17:00:00Z,DAL,PHI, 3 ,2025,G1,"TV ""one"""'),
    ("a.csv", 3, ""),
    ("a.csv", 4, ",2025-09-21 17:00:00,  dal , phi,,20x5,G2,"),
    ("b.csv", 1, "game_id,season,week,home,away,kickoff_utc_iso,venue"),
    ("b.csv", 2, 'G3,2024,7,NYG,BOS,,"Stade ""X"""'),
    ("b.csv", 3, 'G3,2024,7,NYG,BOS,,"Stade ""X"""'),
    ("b.csv", 4, "G4,2024,3.0,NYG,BOS,2024-10-01T17:00:00+00:00,Arena"),
]


def test_parse_matches_csv_module_on_made_up_files(spark):
    lines = spark.createDataFrame(SAMPLE_LINES, "file_name string, line_no int, text string")
    got = Counter(tuple(_norm(x) for x in r) for r in parse_schedule_lines(lines).collect())
    assert got == brute_force(SAMPLE_LINES)
    first = parse_schedule_lines(lines).where(F.col("game_id") == "G1").first()
    assert (first.venue, first.home, first.week) == ("Field, North", "PHI", 3)


def test_parse_matches_csv_module_on_samples(spark, tables_root):
    for sample in ("sf0.001", "odd"):
        lines = schedule_files(spark, f"{tables_root}/{sample}")
        expected = brute_force([tuple(r) for r in lines.collect()])
        got = Counter(tuple(_norm(x) for x in r) for r in parse_schedule_lines(lines).collect())
        assert got == expected, sample


def test_ingest_splits_good_and_bad_and_reruns_add_nothing(spark, tmp_path):
    lines = spark.createDataFrame(SAMPLE_LINES, "file_name string, line_no int, text string")
    landing = ScheduleLanding(spark, str(tmp_path))
    landing.ingest(lines)
    landing.ingest(lines)
    master = landing.master().collect()
    quarantine = landing.quarantine().collect()
    assert sorted(r.game_id for r in master) == ["G1"]
    bad = {(r.file_name, r.line_no): list(r.violations) for r in quarantine}
    assert bad == {
        ("a.csv", 4): ["season", "week"],
        ("b.csv", 2): ["kickoff_utc_iso"],
        ("b.csv", 3): ["kickoff_utc_iso"],
        ("b.csv", 4): ["week"],
    }
    assert len(quarantine) == 4 and len(master) == 1


def test_ingest_on_samples_lands_every_line_once_with_its_violations(spark, tmp_path, tables_root):
    from slatework.functions.rules import game_rules
    from slatework.operators.validation import with_violations
    from slatework.plans import jobs

    for sample in ("sf0.001", "odd"):
        tables = f"{tables_root}/{sample}"
        landed = jobs.schedule_ingest(spark, tables, str(tmp_path / sample))
        expected = with_violations(parse_schedule_lines(schedule_files(spark, tables)), game_rules())
        got = Counter(tuple(_norm(x) for x in r) for r in landed.collect())
        want = Counter(tuple(_norm(x) for x in r) for r in expected.collect())
        assert got == want, sample
