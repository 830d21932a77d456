"""Reference SQL (DuckDB) for the read-only jobs in ``reports``.

Each constant states in plain SQL what one job returns, over views named
after the tables. They are written from the definitions, not derived from
the Spark code, and the tests compare each job with its statement. Doubles
are written with ``e0`` so DuckDB never computes in decimals, and rounding
is ``round_even`` (half to even), as in the jobs.

NaN is tested on the value's text form: Parquet statistics leave NaN out
of a column's min and max, and DuckDB would otherwise use them to decide
that ``isnan`` is false for every row.
"""

from __future__ import annotations


def implied_sql(a: str) -> str:
    """Break-even probability of American price ``a``."""
    return f"(CASE WHEN {a} > 0 THEN 100e0 / ({a} + 100e0) ELSE abs({a} * 1e0) / (abs({a} * 1e0) + 100e0) END)"


def clamp_sql(p: str) -> str:
    """``p`` limited to [0.02, 0.98]; NULL and NaN unchanged."""
    return f"(CASE WHEN {p} IS NULL OR isnan(CAST(CAST({p} AS VARCHAR) AS DOUBLE)) THEN {p} ELSE greatest(least({p}, 0.98e0), 0.02e0) END)"


def fair_compat_sql(p: str) -> str:
    """Fair price with favourites positive, from the clamped ``p``."""
    c = clamp_sql(p)
    return (
        f"(CASE WHEN {c} IS NULL OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL "
        f"WHEN {c} >= 0.5e0 THEN CAST(round_even(100e0 * {c} / (1e0 - {c}), 0) AS INTEGER) "
        f"ELSE CAST(round_even(-100e0 * (1e0 - {c}) / {c}, 0) AS INTEGER) END)"
    )


def fair_standard_sql(p: str) -> str:
    """Fair price in the usual sign convention, from the clamped ``p``."""
    c = clamp_sql(p)
    return (
        f"(CASE WHEN {c} IS NULL OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL WHEN {c} = 0.5e0 THEN 100 "
        f"WHEN {c} > 0.5e0 THEN CAST(round_even(-100e0 * {c} / (1e0 - {c}), 0) AS INTEGER) "
        f"ELSE CAST(round_even(100e0 * (1e0 - {c}) / {c}, 0) AS INTEGER) END)"
    )


def ev_compat_sql(p: str) -> str:
    return f"(({p} * 1.9091e0 - (1e0 - {p})) * 100e0)"


def kelly_compat_sql(p: str, scale: str = "0.25e0") -> str:
    return f"(({p} * 1.9091e0 - (1e0 - {p})) / 1.9091e0 * {scale})"


def grade_sql(ev: str) -> str:
    return (
        f"(CASE WHEN {ev} IS NULL OR isnan(CAST(CAST({ev} AS VARCHAR) AS DOUBLE)) THEN 'NO_PICK' WHEN {ev} >= 3 THEN 'A' "
        f"WHEN {ev} >= 1 THEN 'B' WHEN {ev} >= 0 THEN 'C' ELSE 'NO_PICK' END)"
    )


def violations_sql(checks: list[tuple[str, str]]) -> str:
    """List of the names whose failure condition holds, in order."""
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


VALID_PRICE = "(price_american IS NOT NULL AND (price_american <= -100 OR price_american >= 100))"

PICK_COLUMNS_SQL = (
    "run_id, game_id, season, week, market, side, line, price_american, model_prob, fair_price_american, "
    "ev_percent, z_score, robust_ev_percent, grade, kelly_fraction, stake_units, book, ts_created"
)

GAME_CHECKS = [
    ("game_id", "game_id IS NULL"),
    ("season", "season IS NULL OR season < 2000"),
    ("week", "week IS NULL OR week < 1 OR week > 23"),
    ("home", "home IS NULL"),
    ("away", "away IS NULL"),
    ("kickoff_utc_iso", "kickoff_utc_iso IS NULL"),
]

PICK_CHECKS = [
    ("run_id", "run_id IS NULL"),
    ("game_id", "game_id IS NULL"),
    ("season", "season IS NULL OR season < 2000"),
    ("week", "week IS NULL OR week < 1 OR week > 23"),
    ("market", "market IS NULL OR market NOT IN ('ML', 'ATS', 'OU', 'PROP', 'ATD')"),
    ("side", "side IS NULL"),
    ("price_american", "price_american IS NULL"),
    ("model_prob", "model_prob IS NULL OR isnan(CAST(CAST(model_prob AS VARCHAR) AS DOUBLE)) OR model_prob < 0 OR model_prob > 1"),
    ("fair_price_american", "fair_price_american IS NULL"),
    ("ev_percent", "ev_percent IS NULL"),
    ("z_score", "z_score IS NULL"),
    ("robust_ev_percent", "robust_ev_percent IS NULL"),
    ("grade", "grade IS NULL OR grade NOT IN ('A', 'B', 'C', 'NO_PICK')"),
    ("kelly_fraction", "kelly_fraction IS NULL OR isnan(CAST(CAST(kelly_fraction AS VARCHAR) AS DOUBLE)) OR kelly_fraction < 0 OR kelly_fraction > 1"),
    ("stake_units", "stake_units IS NULL"),
    ("book", "book IS NULL"),
    ("ts_created", "ts_created IS NULL"),
]

QUOTE_CHECKS = [(c, f"{c} IS NULL") for c in ("game_id", "market", "price_american", "book")]

LATEST_QUOTES_CTE = """latest AS (
    SELECT quote_id, game_id, market, line, price_american, book, quoted_at
    FROM odds_quotes
    QUALIFY row_number() OVER (PARTITION BY game_id, market, line, book ORDER BY quoted_at DESC, quote_id DESC) = 1
)"""

PROB_COLUMNS_SQL = "game_id, market, line, model_version, scored_at, model_prob"

IMPLIED_PROBABILITY_PER_QUOTE = f"""
SELECT quote_id, price_american, {implied_sql("price_american")} AS implied_prob
FROM odds_quotes
"""

PRICE_ROUND_TRIP = f"""
WITH prices AS (SELECT DISTINCT price_american FROM odds_quotes WHERE price_american IS NOT NULL),
x AS (SELECT price_american, {implied_sql("price_american")} AS implied_prob FROM prices)
SELECT price_american, implied_prob,
       {fair_compat_sql("implied_prob")} AS back_compat,
       CASE WHEN {clamp_sql("implied_prob")} = 0.5e0 THEN 100 ELSE -{fair_compat_sql("implied_prob")} END AS back_standard
FROM x
"""

CLAMPED_PROBABILITY = f"""
SELECT {PROB_COLUMNS_SQL}, {clamp_sql("model_prob")} AS clamped FROM model_probs
"""

FAIR_PRICE_COMPAT = f"""
SELECT {PROB_COLUMNS_SQL}, {fair_compat_sql("model_prob")} AS fair_price_american FROM model_probs
"""

FAIR_PRICE_STANDARD = f"""
SELECT {PROB_COLUMNS_SQL}, {fair_standard_sql("model_prob")} AS fair_price_american FROM model_probs
"""

EXPECTED_VALUE_FIXED_PAYOFF = f"""
SELECT {PROB_COLUMNS_SQL}, {ev_compat_sql("model_prob")} AS ev_percent FROM model_probs
"""

KELLY_FIXED_PAYOFF = f"""
SELECT {PROB_COLUMNS_SQL}, {kelly_compat_sql("model_prob")} AS kelly_fraction FROM model_probs
"""

REGRADED_PICKS = f"""
SELECT run_id, game_id, ev_percent, grade AS stored_grade, {grade_sql("ev_percent")} AS grade FROM pick_log
"""

LATEST_QUOTE_PER_KEY = f"""
WITH {LATEST_QUOTES_CTE}
SELECT * FROM latest
"""

BEST_PRICE_PER_MARKET = f"""
WITH {LATEST_QUOTES_CTE},
priced AS (SELECT * FROM latest WHERE {VALID_PRICE}),
best AS (
    SELECT game_id, market, line, max(price_american) AS best_price, count(DISTINCT book) AS n_books
    FROM priced GROUP BY game_id, market, line
)
SELECT b.game_id, b.market, b.line, b.best_price,
       list_sort(list_distinct(list(p.book))) AS books, b.n_books
FROM best b
JOIN priced p
  ON p.game_id = b.game_id AND p.market = b.market AND p.line IS NOT DISTINCT FROM b.line
 AND p.price_american = b.best_price
GROUP BY b.game_id, b.market, b.line, b.best_price, b.n_books
"""

LINE_MOVEMENT_PER_BOOK = """
WITH q AS (SELECT DISTINCT * FROM odds_quotes WHERE line IS NOT NULL),
o AS (
    SELECT game_id, market, book, line AS open_line, price_american AS open_price FROM q
    QUALIFY row_number() OVER (PARTITION BY game_id, market, book ORDER BY quoted_at, quote_id) = 1
),
c AS (
    SELECT game_id, market, book, line AS close_line, price_american AS close_price FROM q
    QUALIFY row_number() OVER (PARTITION BY game_id, market, book ORDER BY quoted_at DESC, quote_id DESC) = 1
),
n AS (
    SELECT game_id, market, book, count(DISTINCT quote_id) AS n_quotes, count(DISTINCT line) AS n_lines
    FROM q GROUP BY game_id, market, book
)
SELECT n.game_id, n.market, n.book, o.open_line, o.open_price, c.close_line, c.close_price, n.n_quotes, n.n_lines
FROM n JOIN o USING (game_id, market, book) JOIN c USING (game_id, market, book)
"""

LATE_QUOTES_PER_BOOK = """
WITH q AS (SELECT DISTINCT quote_id, book, quoted_at, received_at FROM odds_quotes),
d AS (SELECT book, quote_id, (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS delay FROM q)
SELECT book, count(*) AS n_quotes, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM d GROUP BY book
"""

REDELIVERED_QUOTES = """
SELECT quote_id, count(*) AS copies FROM odds_quotes GROUP BY quote_id HAVING count(*) > 1
"""

QUOTED_GAMES_NOT_SCHEDULED = """
SELECT game_id, count(DISTINCT quote_id) AS n_quotes, min(quoted_at) AS first_quoted, max(quoted_at) AS last_quoted
FROM odds_quotes q
WHERE NOT EXISTS (SELECT 1 FROM schedule s WHERE s.game_id = q.game_id)
GROUP BY game_id
"""

QUOTES_AT_OR_AFTER_KICKOFF = """
WITH parsed AS (
    SELECT game_id,
           coalesce(try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(kickoff_utc_iso, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%S+00:00')) AS kickoff
    FROM schedule
),
k AS (SELECT game_id, max(kickoff) AS kickoff FROM parsed WHERE kickoff IS NOT NULL GROUP BY game_id)
SELECT DISTINCT q.quote_id, q.game_id, q.book, q.quoted_at, k.kickoff
FROM odds_quotes q JOIN k ON q.game_id = k.game_id
WHERE q.quoted_at >= k.kickoff
"""

QUOTE_VIOLATIONS = f"""
SELECT *, {violations_sql(QUOTE_CHECKS)} AS violations FROM odds_quotes
"""

_BOARD_JOIN = f"""
WITH {LATEST_QUOTES_CTE},
j AS (
    SELECT q.quote_id, q.game_id, q.market, q.line, q.book, q.price_american, q.quoted_at,
           p.model_version, p.scored_at, p.model_prob
    FROM {{quotes}} q
    JOIN model_probs p ON q.game_id = p.game_id AND q.market = p.market AND q.line IS NOT DISTINCT FROM p.line
)"""

PRICE_BOARD_STANDARD = (
    _BOARD_JOIN.replace("{quotes}", f"(SELECT * FROM latest WHERE {VALID_PRICE})")
    + f""",
x AS (
    SELECT *, {clamp_sql("model_prob")} AS c,
           CASE WHEN price_american > 0 THEN price_american / 100e0 ELSE 100e0 / abs(price_american) END AS b
    FROM j
),
y AS (
    SELECT *,
           CASE WHEN c IS NULL OR isnan(CAST(CAST(c AS VARCHAR) AS DOUBLE)) THEN NULL ELSE (c * b - (1e0 - c)) * 100e0 END AS ev_percent,
           CASE WHEN c IS NULL OR isnan(CAST(CAST(c AS VARCHAR) AS DOUBLE)) THEN NULL ELSE greatest(0e0, (c * b - (1e0 - c)) / b * 0.25e0) END AS kelly_fraction
    FROM x
)
SELECT quote_id, game_id, market, line, book, price_american, quoted_at, model_version, scored_at, model_prob,
       {implied_sql("price_american")} AS implied_prob,
       {fair_standard_sql("model_prob")} AS fair_price_american,
       ev_percent, kelly_fraction, {grade_sql("ev_percent")} AS grade
FROM y
"""
)

PRICE_BOARD_COMPAT = (
    _BOARD_JOIN.replace("{quotes}", "latest")
    + f""",
y AS (
    SELECT *,
           CASE WHEN model_prob IS NULL OR isnan(CAST(CAST(model_prob AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {ev_compat_sql("model_prob")} END AS ev_percent,
           CASE WHEN model_prob IS NULL OR isnan(CAST(CAST(model_prob AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {kelly_compat_sql("model_prob")} END AS kelly_fraction
    FROM j
)
SELECT quote_id, game_id, market, line, book, price_american, model_version, scored_at, model_prob,
       {fair_compat_sql("model_prob")} AS fair_price_american,
       ev_percent, kelly_fraction, {grade_sql("ev_percent")} AS grade
FROM y
"""
)

BOARD_ROWS_PER_BOOK_AND_GRADE = f"""
WITH board AS ({PRICE_BOARD_STANDARD})
SELECT book, grade, count(*) AS n_rows FROM board GROUP BY book, grade
"""

SCHEDULE_GAME_COLUMNS = """
SELECT game_id, season, week, home, away, kickoff_utc_iso, venue FROM schedule
"""

REQUESTED_SLATES_CTE = "slates AS (SELECT DISTINCT season, coalesce(nullif(week, 0), 1) AS week FROM slate_requests)"

SCHEDULE_ROWS_OF_REQUESTED_SLATES = """
SELECT s.game_id, s.season, s.week, s.home, s.away, s.kickoff_utc_iso, s.venue
FROM schedule s
WHERE EXISTS (
    SELECT 1 FROM slate_requests r WHERE r.season = s.season AND coalesce(nullif(r.week, 0), 1) = s.week
)
"""

SLATE_GAMES_OR_DEMO = f"""
WITH {REQUESTED_SLATES_CTE}
SELECT s.game_id, s.season, s.week, s.home, s.away, s.kickoff_utc_iso, s.venue
FROM schedule s JOIN slates sl ON s.season = sl.season AND s.week = sl.week
UNION ALL
SELECT 'W' || CAST(sl.week AS VARCHAR) || '_DEMO1', sl.season, sl.week, 'PHI', 'DAL', '2025-09-21T17:00:00Z', 'LFF'
FROM slates sl
WHERE NOT EXISTS (SELECT 1 FROM schedule s WHERE s.season = sl.season AND s.week = sl.week)
"""

REPEATED_GAME_IDS = """
WITH v AS (
    SELECT game_id, season, week, home, away, kickoff_utc_iso, venue, count(*) AS n
    FROM schedule GROUP BY ALL
)
SELECT game_id, CAST(sum(n) AS BIGINT) AS rows_count, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(kickoff_utc_iso) FILTER (WHERE kickoff_utc_iso IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS kickoffs
FROM v GROUP BY game_id HAVING sum(n) > 1
"""

GAME_VIOLATIONS = f"""
SELECT game_id, season, week, home, away, kickoff_utc_iso, venue, {violations_sql(GAME_CHECKS)} AS violations
FROM schedule
"""

SLATE_COVERAGE_COUNTS = f"""
WITH {REQUESTED_SLATES_CTE}
SELECT sl.season, sl.week,
       (SELECT count(*) FROM schedule s WHERE s.season = sl.season AND s.week = sl.week) AS schedule_rows,
       (SELECT count(DISTINCT run_id) FROM run_manifests m WHERE m.season = sl.season AND m.week = sl.week) AS runs,
       (SELECT count(*) FROM pick_log p WHERE p.season = sl.season AND p.week = sl.week) AS picks
FROM slates sl
"""

BASELINE_PICKS = f"""
SELECT game_id, season, week, 'ATS' AS market, home AS side, -2.5e0 AS line, -110 AS price_american,
       greatest(0.52e0, 0.52e0) AS model_prob,
       {fair_compat_sql("greatest(0.52e0, 0.52e0)")} AS fair_price_american,
       {ev_compat_sql("greatest(0.52e0, 0.52e0)")} AS ev_percent,
       0e0 AS z_score, 0e0 AS robust_ev_percent, 'B' AS grade,
       {kelly_compat_sql("greatest(0.52e0, 0.52e0)")} AS kelly_fraction,
       1e0 AS stake_units, 'DraftKings' AS book
FROM schedule
"""

STAMPED_SCHEDULE_ROWS = """
SELECT game_id, season, week, 'run-0001' AS run_id, TIMESTAMP '2025-09-21 12:00:00' AS ts_created FROM schedule
"""

PICKS_IN_TABLE_ORDER = f"""
SELECT {PICK_COLUMNS_SQL} FROM pick_log
"""

PICK_VIOLATIONS = f"""
SELECT {PICK_COLUMNS_SQL}, {violations_sql(PICK_CHECKS)} AS violations FROM pick_log
"""

PICKS_WITH_INCONSISTENT_MATH = f"""
WITH x AS (
    SELECT run_id, game_id, model_prob, fair_price_american,
           {fair_compat_sql("model_prob")} AS expected_fair,
           ev_percent,
           CASE WHEN model_prob IS NULL OR isnan(CAST(CAST(model_prob AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {ev_compat_sql("model_prob")} END AS expected_ev
    FROM pick_log
)
SELECT * FROM x
WHERE fair_price_american IS DISTINCT FROM expected_fair
   OR expected_ev IS NULL OR ev_percent IS NULL
   OR abs(ev_percent - expected_ev) > 1e-9 * abs(expected_ev)
"""

REPEATED_PICKS = f"""
SELECT {PICK_COLUMNS_SQL}, count(*) AS copies FROM pick_log GROUP BY ALL HAVING count(*) > 1
"""

PICKS_PER_RUN = """
SELECT run_id, count(*) AS n_picks, count(DISTINCT game_id) AS n_games, sum(stake_units) AS total_stake,
       min(ts_created) AS first_created, max(ts_created) AS last_created
FROM pick_log GROUP BY run_id
"""

PICKS_WITHOUT_MANIFEST = f"""
SELECT {PICK_COLUMNS_SQL} FROM pick_log p
WHERE NOT EXISTS (SELECT 1 FROM run_manifests m WHERE m.run_id = p.run_id)
"""

PICKS_OF_LATEST_RUN_PER_SLATE = f"""
WITH runs AS (
    SELECT * FROM run_manifests
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY write_seq DESC) = 1
),
latest AS (
    SELECT run_id FROM runs WHERE season IS NOT NULL AND week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, week ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT {PICK_COLUMNS_SQL} FROM pick_log WHERE run_id IN (SELECT run_id FROM latest)
"""

MANIFESTS_WITH_DEFAULTS = f"""
SELECT run_id, season, week, coalesce(profile, 'local') AS profile, coalesce(seed, 42) AS seed,
       coalesce(settings_json, '{{}}') AS settings_json, started_at, write_seq,
       {violations_sql([(c, f"{c} IS NULL") for c in ("run_id", "season", "week")])} AS violations
FROM run_manifests
"""

MANIFEST_SETTINGS_FIELDS = """
WITH t AS (SELECT write_seq, run_id, coalesce(settings_json, '{}') AS s FROM run_manifests),
v AS (SELECT *, coalesce(json_valid(s) AND try(json_type(s)) = 'OBJECT', false) AS valid FROM t),
o AS (SELECT write_seq, run_id, valid, CASE WHEN valid THEN s END AS js FROM v)
SELECT write_seq, run_id, valid,
       CASE WHEN json_type(js, '$.confidence_floor') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(js, '$.confidence_floor') AS DOUBLE) END AS confidence_floor,
       CASE WHEN json_type(js, '$.kelly_scale') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(js, '$.kelly_scale') AS DOUBLE) END AS kelly_scale,
       CASE WHEN json_type(js, '$.books') = 'ARRAY'
             AND len(list_filter(json_extract(js, '$.books[*]'), lambda e: json_type(e) <> 'VARCHAR')) = 0
            THEN json_extract_string(js, '$.books[*]') END AS books
FROM o
"""

PICKS_AGAINST_CLOSING_QUOTE = f"""
WITH parsed AS (
    SELECT game_id,
           coalesce(try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(kickoff_utc_iso, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%S+00:00')) AS kickoff
    FROM schedule
),
k AS (SELECT game_id, max(kickoff) AS kickoff FROM parsed WHERE kickoff IS NOT NULL GROUP BY game_id),
closing AS (
    SELECT q.quote_id, q.game_id, q.market, q.line, q.book, q.price_american
    FROM odds_quotes q JOIN k ON q.game_id = k.game_id
    WHERE {VALID_PRICE} AND q.quoted_at < k.kickoff
    QUALIFY row_number() OVER (PARTITION BY q.game_id, q.market, q.line, q.book
                               ORDER BY q.quoted_at DESC, q.quote_id DESC) = 1
),
j AS (
    SELECT p.run_id, p.game_id, p.market, p.line, p.book, p.price_american,
           c.quote_id AS close_quote_id, c.price_american AS close_price
    FROM pick_log p
    LEFT JOIN closing c
      ON p.game_id = c.game_id AND p.market = c.market AND p.line IS NOT DISTINCT FROM c.line AND p.book = c.book
)
SELECT *, {implied_sql("price_american")} AS pick_implied, {implied_sql("close_price")} AS close_implied,
       {implied_sql("close_price")} - {implied_sql("price_american")} AS clv
FROM j
"""
