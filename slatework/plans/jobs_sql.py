"""Reference SQL (DuckDB) for what the writing jobs in ``jobs`` leave in storage.

Each constant states the rows a job returns after writing and reading back,
over views named after the input tables. Jobs whose run ids or times are
made at run time (the batch and backfill runs) have no statement here;
their tests check them by their properties.
"""

from __future__ import annotations

from .reports_sql import (
    PICK_CHECKS,
    PICK_COLUMNS_SQL,
    QUOTE_CHECKS,
    ev_compat_sql,
    fair_compat_sql,
    kelly_compat_sql,
    violations_sql,
)

PICKS_OF_SAMPLE_RUN = f"""
WITH games AS (
    SELECT game_id, season, week, home FROM schedule WHERE season = 2025 AND week = 3
),
slate AS (
    SELECT * FROM games
    UNION ALL
    SELECT 'W3_DEMO1', 2025, 3, 'PHI' WHERE NOT EXISTS (SELECT 1 FROM games)
)
SELECT 'run-0001' AS run_id, game_id, season, week, 'ATS' AS market, home AS side, -2.5e0 AS line,
       -110 AS price_american, 0.52e0 AS model_prob,
       {fair_compat_sql("0.52e0")} AS fair_price_american,
       {ev_compat_sql("0.52e0")} AS ev_percent,
       0e0 AS z_score, 0e0 AS robust_ev_percent, 'B' AS grade,
       {kelly_compat_sql("0.52e0")} AS kelly_fraction,
       1e0 AS stake_units, 'DraftKings' AS book, TIMESTAMP '2025-09-21 12:00:00' AS ts_created
FROM slate
"""

ALL_PICK_LOG_ROWS = f"""
SELECT {PICK_COLUMNS_SQL} FROM pick_log
"""

EXPORTED_PICK_ROWS = """
SELECT game_id, season, week, market, side, line, model_prob, fair_price_american, price_american, ev_percent,
       z_score, robust_ev_percent, grade, kelly_fraction, stake_units, book, run_id,
       strftime(ts_created, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ts_created
FROM pick_log
"""

REFUSED_PICKS = f"""
WITH v AS (SELECT {PICK_COLUMNS_SQL}, {violations_sql(PICK_CHECKS)} AS violations FROM pick_log)
SELECT * FROM v WHERE len(violations) > 0
"""

RUNS_FROM_LAST_MANIFEST_WRITE = """
SELECT run_id, season, week, coalesce(profile, 'local') AS profile, started_at,
       coalesce(settings_json, '{}') AS settings_json
FROM run_manifests
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY write_seq DESC) = 1
"""

LANDED_QUOTES = f"""
SELECT DISTINCT quote_id, game_id, market, line, price_american, book, quoted_at, received_at,
       {violations_sql(QUOTE_CHECKS)} AS violations
FROM odds_quotes
"""

LATEST_LANDED_QUOTE_PER_KEY = """
WITH landed AS (
    SELECT DISTINCT quote_id, game_id, market, line, price_american, book, quoted_at
    FROM odds_quotes
    WHERE game_id IS NOT NULL AND market IS NOT NULL AND price_american IS NOT NULL AND book IS NOT NULL
)
SELECT * FROM landed
QUALIFY row_number() OVER (PARTITION BY game_id, market, line, book ORDER BY quoted_at DESC, quote_id DESC) = 1
"""
