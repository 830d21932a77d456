"""Reference SQL (DuckDB) for the tables the feed streams keep current.

Once a stream has caught up with the whole feed, its table equals a batch
query over the same rows; these constants state those results.
"""

from __future__ import annotations

from ..plans.reports_sql import LATEST_QUOTE_PER_KEY, PRICE_BOARD_STANDARD

LATEST_QUOTE_PER_KEY_STREAMED = LATEST_QUOTE_PER_KEY

PRICE_BOARD_STREAMED = PRICE_BOARD_STANDARD

DISTINCT_QUOTES_PER_BOOK_AND_HOUR = """
SELECT book, date_trunc('hour', quoted_at) AS window_start,
       date_trunc('hour', quoted_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT quote_id) AS n_quotes
FROM odds_quotes
GROUP BY book, date_trunc('hour', quoted_at)
"""
