"""Schedule CSV files on disk, each with its own header, against Python's csv module."""

from __future__ import annotations

import csv
import io
from collections import Counter

from slatework import schemas as S
from slatework.sources.schedule_csv import read_schedule_folder

# Made-up schedule files: headers in different orders, an extra column,
# quoted commas and quotes, empty fields and lines, and dirty week text.
FILES = {
    "a/week1.csv": [
        "game_id,season,week,home,away,kickoff_utc_iso,venue",
        "2025_01_AAA_BBB_1,2025,1,BBB,AAA,2025-09-07T17:00:00Z,Field One",
        "",
        '2025_01_CCC_DDD_2,2025, 1 ,DDD,CCC,2025-09-07 20:00:00,"Stadium, North"',
        '2025_01_CCC_DDD_2,2025, 1 ,DDD,CCC,2025-09-07 20:00:00,"Stadium, North"',
    ],
    "a/week2.csv": [
        "venue,away,home,kickoff_utc_iso,week,season,game_id,broadcast",
        '"The ""Dome""",EEE,FFF,,2,2025,2025_02_EEE_FFF_3,TV1',
        ",GGG, hhh,2025-09-14T17:00:00+00:00,,20x5,2025_02_GGG_HHH_4,",
    ],
    "b/c/week3.csv": [
        "season,week,game_id,away,home,venue,kickoff_utc_iso",
        "2024,3,2024_03_III_JJJ_5,III,JJJ,Älvsborg Arena,2024-09-22T17:00:00Z",
    ],
}


def _expected():
    rows = Counter()
    for lines in FILES.values():
        header, *data = list(csv.reader(io.StringIO("\n".join(lines) + "\n")))
        for fields in data:
            if not fields:
                continue
            record = dict(zip(header, fields))
            out = []
            for name in S.GAME_COLUMNS:
                value = record.get(name) or None
                if name in ("season", "week") and value is not None:
                    value = int(value.strip()) if value.strip().lstrip("-").isdigit() else None
                out.append(value)
            rows[tuple(out)] += 1
    return rows


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    for tasks in (1, 1_000):
        games = read_schedule_folder(spark, str(tmp_path), tasks=tasks)
        assert games.columns == [*S.GAME_COLUMNS, "file_name"]
        got = Counter(tuple(r) for r in games.select(*S.GAME_COLUMNS).collect())
        assert got == _expected()
        files = {r["file_name"].rsplit("/", 1)[-1] for r in games.select("file_name").distinct().collect()}
        assert files == {"week1.csv", "week2.csv", "week3.csv"}
