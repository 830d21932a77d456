"""Reference SQL (DuckDB) for the jobs in ``outcomes`` and for picks by the model's probabilities."""

from __future__ import annotations

from .reports_sql import clamp_sql, implied_sql

_OFFERS = """
offers AS (
  SELECT * FROM (
    SELECT game_id, market, line, lower(trim(side)) AS side, lower(trim(book)) AS book, price_id, price_american AS a
    FROM side_quotes
    QUALIFY row_number() OVER (PARTITION BY game_id, market, line, lower(trim(side)), lower(trim(book))
                               ORDER BY quoted_at DESC, price_id DESC) = 1)
  WHERE a <= -100 OR a >= 100)"""

_PAIRS = f"""
{_OFFERS},
pairs AS (
  SELECT x.game_id, x.market, x.line, x.book, x.a AS price_1, y.a AS price_2,
         {implied_sql("x.a")} AS i1, {implied_sql("y.a")} AS i2
  FROM offers x JOIN offers y
    ON x.game_id = y.game_id AND x.market = y.market AND x.line IS NOT DISTINCT FROM y.line AND x.book = y.book
   AND (x.side, y.side) IN (('home', 'away'), ('over', 'under')))"""

MARGIN_FREE_PROBABILITIES = f"""
WITH {_PAIRS}
SELECT game_id, market, line, book, price_1, price_2, i1 / (i1 + i2) AS prob_1, i2 / (i1 + i2) AS prob_2, 1 - 1 / (i1 + i2) AS hold
FROM pairs"""

HOLD_PER_BOOK_AND_MARKET = f"""
WITH {_PAIRS}
SELECT book, market, count(*) AS n_pairs, avg(1 - 1 / (i1 + i2)) AS mean_hold,
       min(1 - 1 / (i1 + i2)) AS min_hold, max(1 - 1 / (i1 + i2)) AS max_hold
FROM pairs GROUP BY book, market"""

_SCORES = """
scores AS (
  SELECT * FROM (
    SELECT game_id, upper(trim(home)) AS h, upper(trim(away)) AS v, home_score, away_score
    FROM game_results QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1)
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL)"""


def _settled(picks: str) -> str:
    return f"""
{_SCORES},
led AS (
  SELECT p.*, s.home_score, s.away_score, s.home_score + s.away_score AS t, upper(trim(p.side)) AS s,
         CASE WHEN upper(trim(p.side)) IN ('HOME', s.h) THEN s.home_score - s.away_score
              WHEN upper(trim(p.side)) IN ('AWAY', s.v) THEN s.away_score - s.home_score END AS d,
         CASE WHEN CAST(p.line AS VARCHAR) <> 'nan' THEN p.line END AS l
  FROM {picks} p LEFT JOIN scores s USING (game_id)),
margins AS (
  SELECT *, CASE WHEN market = 'ML' THEN d WHEN market = 'ATS' THEN d + l
                 WHEN market = 'OU' AND s = 'OVER' THEN t - l WHEN market = 'OU' AND s = 'UNDER' THEN l - t END AS m
  FROM led),
settled AS (
  SELECT *, CASE WHEN m IS NULL OR price_american IS NULL OR abs(price_american) < 100 THEN 'open'
                 WHEN m > 0 THEN 'won' WHEN m < 0 THEN 'lost' ELSE 'push' END AS result,
         CASE result WHEN 'won' THEN stake_units * (CASE WHEN price_american > 0 THEN price_american / 100e0 ELSE 100e0 / abs(price_american) END)
                     WHEN 'lost' THEN -stake_units WHEN 'push' THEN 0e0 END AS profit_units
  FROM margins)"""


SETTLED_PICKS = f"""
WITH {_settled("pick_log")}
SELECT run_id, game_id, season, week, market, side, line, price_american, model_prob, grade, stake_units, book,
       home_score, away_score, result, profit_units
FROM settled"""

WEEKLY_RECORD_PER_SEASON = f"""
WITH {_settled("(SELECT DISTINCT * FROM pick_log)")},
weeks AS (
  SELECT season, week, count(*) FILTER (result = 'won') AS won, count(*) FILTER (result = 'lost') AS lost,
         count(*) FILTER (result = 'push') AS pushed, sum(stake_units) AS staked, sum(profit_units) AS profit
  FROM settled WHERE result <> 'open' GROUP BY season, week)
SELECT *, sum(profit) OVER (PARTITION BY season ORDER BY week) AS season_profit FROM weeks"""

CALIBRATION_PER_VERSION_MARKET_AND_BAND = f"""
WITH {_SCORES},
margins AS (
  SELECT model_version, market, model_prob AS p,
         CASE market WHEN 'ML' THEN home_score - away_score
                     WHEN 'ATS' THEN home_score - away_score + CASE WHEN CAST(line AS VARCHAR) <> 'nan' THEN line END
                     WHEN 'OU' THEN home_score + away_score - CASE WHEN CAST(line AS VARCHAR) <> 'nan' THEN line END END AS m
  FROM model_probs JOIN scores USING (game_id)
  WHERE CAST(model_prob AS VARCHAR) <> 'nan' AND model_prob BETWEEN 0 AND 1)
SELECT model_version, market, CAST(least(floor(p * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(p) AS mean_prob,
       avg(CASE WHEN m > 0 THEN 1e0 ELSE 0e0 END) AS hit_rate, avg((p - CASE WHEN m > 0 THEN 1e0 ELSE 0e0 END) ** 2) AS brier
FROM margins WHERE m <> 0 GROUP BY ALL"""

#: The columns of stored model picks that don't depend on the run.
BEST_OFFER_PER_GAME = f"""
WITH {_OFFERS},
probs AS (
  SELECT game_id, market, line, model_prob AS p FROM model_probs
  WHERE CAST(model_prob AS VARCHAR) <> 'nan' AND model_prob BETWEEN 0 AND 1
  QUALIFY row_number() OVER (PARTITION BY game_id, market, line ORDER BY scored_at DESC, model_version DESC, model_prob DESC) = 1),
own AS (
  SELECT o.*, CASE WHEN side IN ('home', 'over') THEN p ELSE 1 - p END AS q, {clamp_sql("q")} AS c,
         CASE WHEN a > 0 THEN a / 100e0 ELSE 100e0 / abs(a) END AS b, (c * b - (1 - c)) * 100 AS ev
  FROM offers o JOIN probs r ON o.game_id = r.game_id AND o.market = r.market AND o.line IS NOT DISTINCT FROM r.line
  WHERE o.market IN ('ML', 'ATS', 'OU')),
slates AS (SELECT game_id, min((season, week)) AS s FROM schedule WHERE season >= 2000 AND week BETWEEN 1 AND 23 GROUP BY game_id)
SELECT game_id, s[1] AS season, s[2] AS week, market, side, CASE WHEN side = 'away' THEN 0 - line ELSE line END AS line, a AS price_american,
       q AS model_prob, ev AS ev_percent, greatest(ev / 100 / b * 0.25, 0) AS kelly_fraction, book
FROM own JOIN slates USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY round(ev, 6) DESC, price_id) = 1"""

_KICKOFF = """coalesce(
  try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(kickoff_utc_iso, '%Y-%m-%d %H:%M:%S'),
  try_strptime(kickoff_utc_iso, '%Y-%m-%dT%H:%M:%S+00:00'))"""

OFFERS_WHEN_PICKED = """
WITH picks AS (SELECT row_number() OVER () AS n, * FROM pick_log),
teams AS (SELECT game_id, list(lower(trim(home))) AS h, list(lower(trim(away))) AS v FROM schedule GROUP BY game_id),
asked AS (
  SELECT p.*, CASE WHEN lower(trim(side)) = 'home' OR list_contains(h, lower(trim(side))) THEN 'home'
                   WHEN lower(trim(side)) = 'away' OR list_contains(v, lower(trim(side))) THEN 'away' ELSE lower(trim(side)) END AS s
  FROM picks p LEFT JOIN teams USING (game_id)),
offers AS (
  SELECT a.n, q.price_id, q.line AS l, q.price_american AS a, q.quoted_at
  FROM asked a JOIN side_quotes q ON q.game_id = a.game_id AND q.market = a.market AND lower(trim(q.side)) = a.s
   AND lower(trim(q.book)) = lower(trim(a.book)) AND q.quoted_at <= a.ts_created
  QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY q.quoted_at DESC, q.price_id DESC) = 1)
SELECT run_id, game_id, season, week, market, side, line, price_american, book, ts_created, price_id AS offered_id,
       CASE WHEN s = 'away' AND market = 'ATS' THEN 0.0 - l ELSE l END AS offered_line, a AS offered_price, quoted_at AS offered_at
FROM asked LEFT JOIN offers USING (n)"""

SURE_PROFITS_BETWEEN_BOOKS = f"""
WITH kickoffs AS (SELECT game_id, max({_KICKOFF}) AS kickoff FROM schedule GROUP BY game_id),
posted AS (
  SELECT game_id, market, line, lower(trim(side)) AS side, lower(trim(book)) AS book, quoted_at, price_id, price_american AS a
  FROM side_quotes
  QUALIFY row_number() OVER (PARTITION BY game_id, market, line, lower(trim(side)), lower(trim(book)), quoted_at ORDER BY price_id DESC) = 1),
held AS (
  SELECT posted.*, least(lead(quoted_at) OVER (PARTITION BY game_id, market, line, side, book ORDER BY quoted_at), kickoff) AS until,
         CASE WHEN side IN ('home', 'over') THEN 1 WHEN side IN ('away', 'under') THEN 2 END AS no
  FROM posted LEFT JOIN kickoffs USING (game_id)),
offers AS (SELECT *, {implied_sql("a")} AS i FROM held WHERE (a <= -100 OR a >= 100) AND (until IS NULL OR quoted_at < until))
SELECT x.game_id, x.market, x.line, x.price_id AS price_id_1, y.price_id AS price_id_2, x.book AS book_1, y.book AS book_2,
       x.a AS price_1, y.a AS price_2, greatest(x.quoted_at, y.quoted_at) AS starts_at, least(x.until, y.until) AS ends_at,
       1 / (x.i + y.i) - 1 AS profit
FROM offers x JOIN offers y
  ON x.game_id = y.game_id AND x.market = y.market AND x.line IS NOT DISTINCT FROM y.line AND x.no = 1 AND y.no = 2 AND x.book <> y.book
 AND (x.until IS NULL OR y.quoted_at < x.until) AND (y.until IS NULL OR x.quoted_at < y.until)
WHERE x.i + y.i < 0.99999999"""

BOOKS_THAT_FOLLOW_A_MOVE = """
WITH posted AS (
    SELECT DISTINCT game_id, lower(trim(market)) AS market, lower(trim(book)) AS book, quoted_at, quote_id, line
    FROM odds_quotes WHERE lower(trim(market)) IN ('ats', 'ou') AND line IS NOT NULL AND CAST(line AS VARCHAR) <> 'nan'
), compared AS (
    SELECT *, lag(line) OVER (PARTITION BY game_id, market, book ORDER BY quoted_at, quote_id) AS line_before FROM posted
), moves AS (
    SELECT *, line > line_before AS up FROM compared WHERE line <> line_before
), followed AS (
    SELECT a.quote_id, a.book AS leader, b.book AS follower, min(epoch_us(b.quoted_at) - epoch_us(a.quoted_at)) AS delay
    FROM moves a JOIN moves b ON a.game_id = b.game_id AND a.market = b.market AND a.up = b.up AND a.book <> b.book
        AND b.quoted_at > a.quoted_at AND b.quoted_at <= a.quoted_at + INTERVAL 600 SECOND
    GROUP BY ALL
), books AS (SELECT book, count(*) AS n_moves FROM moves GROUP BY book)
SELECT l.book AS leader, f.book AS follower, l.n_moves, count(w.quote_id) AS n_followed,
    count(w.quote_id) / l.n_moves AS follow_rate, sum(w.delay) / count(w.quote_id) / 1e6 AS mean_delay_seconds
FROM books l JOIN books f ON l.book <> f.book LEFT JOIN followed w ON w.leader = l.book AND w.follower = f.book
GROUP BY l.book, f.book, l.n_moves
"""
