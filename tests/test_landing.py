"""Feed landing and folder CSV reading."""

from __future__ import annotations

from slatework.plans.ingest import QuoteLanding
from slatework.sources.schedule_csv import read_schedule_csv
from slatework.sources.tables import odds_quotes


def test_quote_landing_keeps_each_quote_once_across_reruns(spark, tmp_path, tables_root):
    quotes = odds_quotes(spark, f"{tables_root}/odd")
    landing = QuoteLanding(spark, str(tmp_path))
    landing.ingest(quotes)
    landing.ingest(quotes)
    landed = landing.landed()
    distinct_ids = quotes.select("quote_id").distinct().count()
    assert landed.count() == distinct_ids
    assert landed.select("quote_id").distinct().count() == distinct_ids
    bad = landing.quarantine().collect()
    assert bad and all(len(r.violations) > 0 for r in bad)
    assert landing.history().where("game_id IS NULL OR market IS NULL OR price_american IS NULL OR book IS NULL").isEmpty()


def test_folder_csv_matches_columns_by_name(spark, tmp_path):
    # A made-up landed schedule file with its columns in another order.
    folder = tmp_path / "schedules"
    folder.mkdir()
    (folder / "week3.csv").write_text(
        'away,home,game_id,venue,week,season,kickoff_utc_iso,broadcast\n'
        'DAL,PHI,G1,"Field, ""North""", 3 ,2025,2025-09-21T17:00:00Z,TV\n'
        'NYG,BOS,G2,,x,2025,,\n'
    )
    rows = {r.game_id: r for r in read_schedule_csv(spark, str(folder)).collect()}
    assert (rows["G1"].home, rows["G1"].away, rows["G1"].venue, rows["G1"].week) == ("PHI", "DAL", 'Field, "North"', 3)
    assert rows["G2"].week is None and rows["G2"].venue is None and rows["G2"].kickoff_utc_iso is None
