"""Reference SQL (DuckDB dialect) for the line-stream and queue queries.

Each constant is a complete query over the tables registered as views under their own
names.  Tokens follow the single-space split with trailing empty tokens dropped.
"""

from __future__ import annotations

TOKENS_CTE = """
lines AS (
  SELECT line_id, arrival_ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM word_lines
),
tokens AS (
  SELECT line_id, arrival_ts, i - 1 AS position, tokens[i] AS word
  FROM lines, range(1, len(tokens) + 1) AS r(i)
)"""

EXPLODE_WORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(position AS INTEGER) AS position, word FROM tokens"""

SOCKET_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT (epoch_us(arrival_ts) // 1000) // 3000 AS batch_id, word, count(*) AS "count"
FROM tokens GROUP BY ALL"""

KAFKA_WORD_COUNT_SQL = """
WITH records AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM ad_click_log
                 WHERE value IS NOT NULL),
lines AS (
  SELECT arrival_ts,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM records),
tokens AS (SELECT arrival_ts, tokens[i] AS word FROM lines, range(1, len(tokens) + 1) AS r(i))
SELECT (epoch_us(arrival_ts) // 1000) // 3000 AS batch_id, word, count(*) AS "count"
FROM tokens GROUP BY ALL"""

WINDOW_COUNTS_CTE = f"""{TOKENS_CTE},
stamped AS (SELECT word, (epoch_us(arrival_ts) // 1000) // 6000 AS pane FROM tokens),
windows AS (
  SELECT slot, word, count(*) AS n FROM (
    SELECT pane AS slot, word FROM stamped
    UNION ALL SELECT pane - 1, word FROM stamped)
  GROUP BY ALL
)"""

SLIDING_WORD_COUNT_SQL = f"""WITH {WINDOW_COUNTS_CTE}
SELECT make_timestamp(slot * 6000 * 1000) AS window_start,
       make_timestamp((slot * 6000 + 12000) * 1000) AS window_end, word, n AS "count"
FROM windows"""

TOP_WORDS_PER_WINDOW_SQL = f"""WITH {WINDOW_COUNTS_CTE},
ranked AS (SELECT slot, word, n, row_number() OVER (PARTITION BY slot ORDER BY n DESC, word) AS rank
           FROM windows)
SELECT make_timestamp(slot * 6000 * 1000) AS window_start, CAST(rank AS INTEGER) AS rank, word,
       n AS "count"
FROM ranked WHERE rank <= 10"""

WORD_TOTALS_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(*) AS "count", count(DISTINCT line_id) AS lines FROM tokens GROUP BY word"""

QUEUE_BATCH_SUM_SQL = """
SELECT (epoch_us(queued_ts) // 1000) // 4000 AS batch_id, CAST(sum(value) AS BIGINT) AS total
FROM queued_numbers GROUP BY ALL HAVING count(value) > 0"""

QUEUE_RUNNING_TOTAL_SQL = """
WITH sums AS (
  SELECT (epoch_us(queued_ts) // 1000) // 4000 AS batch_id, sum(value) AS total,
         count(value) AS n
  FROM queued_numbers GROUP BY ALL HAVING count(value) > 0)
SELECT batch_id, CAST(sum(total) OVER (ORDER BY batch_id) AS BIGINT) AS running_total,
       CAST(sum(n) OVER (ORDER BY batch_id) AS BIGINT) AS n_values
FROM sums"""
