"""Reference SQL (DuckDB dialect) stating what the click queries return.

Each constant is a complete query over the tables registered as views under their own
names (``ad_click_log``, ``black_list``, ...).  They restate the rules independently of
the DataFrame code and are used by the tests to check it row for row.  The feedback loop
uses its closed form: a user's first crossing is found from the unfiltered clicks,
because every click of a user is accepted until the user is banned.
"""

from __future__ import annotations

from tallystream.functions.clicks import MAX_EPOCH_MS, MIN_EPOCH_MS, decimal_digit_translation

_SOURCE_DIGITS, _ASCII_DIGITS = decimal_digit_translation()


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Distinct records with the split line, its field count after trailing empty fields are
# dropped, and the timestamp field as an integer when it is valid.
RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
  FROM ad_click_log
),
split AS (
  SELECT r.*,
         string_split(value, ' ') AS parts,
         CASE WHEN value = '' THEN 1
              WHEN rtrim(value, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(value, ' '), ' ')) END AS n_fields,
         translate(string_split(value, ' ')[1], {_quote(_SOURCE_DIGITS)}, {_quote(_ASCII_DIGITS)})
           AS ts_text,
         (epoch_us(arrival_ts) // 1000) // 3000 AS batch_id
  FROM records r
),
checked AS (
  SELECT s.*,
         CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+')
                   AND TRY_CAST(ts_text AS BIGINT) BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS}
              THEN TRY_CAST(ts_text AS BIGINT) END AS ts_value
  FROM split s
)"""

CLICKS_CTE = (
    RECORDS_CTE
    + """,
clicks AS (
  SELECT topic, kafka_partition, kafka_offset, arrival_ts, batch_id,
         ts_value AS ts,
         strftime(epoch_ms(ts_value), '%Y-%m-%d') AS dt,
         strftime(epoch_ms(ts_value), '%H:%M') AS hm,
         parts[2] AS area, parts[3] AS city, parts[4] AS userid, parts[5] AS adid
  FROM checked
  WHERE value IS NOT NULL AND n_fields >= 5 AND ts_value IS NOT NULL
)"""
)


def accepted_cte(threshold: int = 30) -> str:
    """CTEs ``listed``, ``stored``, ``running``, ``bans``, ``status`` and ``accepted``."""
    return (
        CLICKS_CTE
        + f""",
listed AS (SELECT DISTINCT userid FROM black_list WHERE userid IS NOT NULL),
stored AS (SELECT dt, userid, adid, max("count") AS stored FROM user_ad_count GROUP BY ALL),
key_batches AS (
  SELECT dt, userid, adid, batch_id, count(*) AS n
  FROM clicks WHERE userid NOT IN (SELECT userid FROM listed)
  GROUP BY ALL
),
running AS (
  SELECT k.*, coalesce(s.stored, 0)
           + sum(n) OVER (PARTITION BY k.dt, k.userid, k.adid ORDER BY k.batch_id) AS total
  FROM key_batches k LEFT JOIN stored s USING (dt, userid, adid)
),
bans AS (
  SELECT userid, min(batch_id) AS ban_batch FROM running WHERE total >= {threshold} GROUP BY userid
),
accepted AS (
  SELECT c.* FROM clicks c LEFT JOIN bans b USING (userid)
  WHERE c.userid NOT IN (SELECT userid FROM listed)
    AND (b.ban_batch IS NULL OR c.batch_id <= b.ban_batch)
)"""
    )


CLICK_COLUMNS_SQL = (
    "topic, kafka_partition, kafka_offset, arrival_ts, batch_id, ts, dt, hm, area, city, userid, adid"
)

PARSED_CLICKS_SQL = f"WITH {CLICKS_CTE} SELECT {CLICK_COLUMNS_SQL} FROM clicks"

PARSE_REJECTS_SQL = f"""WITH {RECORDS_CTE}
SELECT topic, kafka_partition, kafka_offset, arrival_ts, value,
       CASE WHEN value IS NULL THEN 'null' WHEN n_fields < 5 THEN 'fields' ELSE 'timestamp' END
         AS reason
FROM checked
WHERE value IS NULL OR n_fields < 5 OR ts_value IS NULL"""

ACCEPTED_CLICKS_SQL = f"WITH {accepted_cte()} SELECT {CLICK_COLUMNS_SQL} FROM accepted"

FINAL_BLACKLIST_SQL = f"""WITH {accepted_cte()}
SELECT userid, CAST(NULL AS BIGINT) AS ban_batch FROM listed
UNION ALL SELECT userid, ban_batch FROM bans"""

USER_AD_DAILY_TOTALS_SQL = f"""WITH {accepted_cte()}
SELECT dt, userid, adid, CAST(sum(n) AS BIGINT) AS "count" FROM (
  SELECT dt, userid, adid, stored AS n FROM stored
  UNION ALL SELECT dt, userid, adid, 1 FROM accepted) GROUP BY ALL"""

AREA_CITY_AD_TOTALS_SQL = f"""WITH {accepted_cte()},
area_stored AS (SELECT dt, area, city, adid, max("count") AS n FROM area_city_ad_count GROUP BY ALL)
SELECT dt, area, city, adid, CAST(sum(n) AS BIGINT) AS "count" FROM (
  SELECT * FROM area_stored
  UNION ALL SELECT dt, area, city, adid, 1 FROM accepted) GROUP BY ALL"""

ACCEPTED_PER_BATCH_SQL = f"""WITH {accepted_cte()},
span AS (SELECT min(batch_id) AS lo, max(batch_id) AS hi FROM split),
batches AS (SELECT range AS batch_id FROM span, range(span.lo, span.hi + 1)),
per AS (SELECT batch_id, count(*) AS n FROM accepted GROUP BY ALL)
SELECT b.batch_id, CAST(coalesce(per.n, 0) AS BIGINT) AS accepted
FROM batches b LEFT JOIN per USING (batch_id)"""

BAN_TIMELINE_SQL = f"""WITH {accepted_cte()},
crossing AS (
  SELECT r.userid, r.dt, r.adid, r.total,
         row_number() OVER (PARTITION BY r.userid ORDER BY r.dt, r.adid) AS rn
  FROM running r JOIN bans b ON r.userid = b.userid AND r.batch_id = b.ban_batch
  WHERE r.total >= 30),
later AS (
  SELECT c.userid, count(*) AS n FROM clicks c JOIN bans b USING (userid)
  WHERE c.batch_id > b.ban_batch GROUP BY ALL)
SELECT b.userid, b.ban_batch, x.dt AS trigger_dt, x.adid AS trigger_adid,
       CAST(x.total AS BIGINT) AS trigger_total, CAST(coalesce(l.n, 0) AS BIGINT) AS dropped_after
FROM bans b JOIN crossing x ON b.userid = x.userid AND x.rn = 1
LEFT JOIN later l ON l.userid = b.userid"""

DAILY_USER_AD_COUNT_SQL = f"""WITH {CLICKS_CTE}
SELECT dt, userid, adid, count(*) AS "count" FROM clicks GROUP BY ALL"""

DAILY_AREA_CITY_AD_COUNT_SQL = f"""WITH {CLICKS_CTE}
SELECT dt, area, city, adid, count(*) AS "count" FROM clicks GROUP BY ALL"""

BLACKLIST_FILTER_SQL = f"""WITH {CLICKS_CTE}
SELECT {CLICK_COLUMNS_SQL} FROM clicks
WHERE userid NOT IN (SELECT userid FROM black_list WHERE userid IS NOT NULL)"""

TOTAL_LOOKUP_SQL = f"""WITH {CLICKS_CTE},
stored AS (SELECT dt, userid, adid, max("count") AS stored FROM user_ad_count GROUP BY ALL)
SELECT c.dt, c.userid, c.adid, CAST(coalesce(s.stored, 0) AS BIGINT) AS stored, c.clicks
FROM (SELECT dt, userid, adid, count(*) AS clicks FROM clicks GROUP BY ALL) c
LEFT JOIN stored s USING (dt, userid, adid)"""

THRESHOLD_OFFENDERS_SQL = """
SELECT DISTINCT dt, userid, adid, "count" FROM user_ad_count WHERE "count" >= 30"""

INSERT_IF_ABSENT_SQL = """
SELECT DISTINCT userid, false AS added FROM black_list WHERE userid IS NOT NULL
UNION ALL
SELECT DISTINCT userid, true FROM user_ad_count
WHERE "count" >= 30 AND userid NOT IN (SELECT userid FROM black_list WHERE userid IS NOT NULL)"""

BLACKLIST_CONSISTENCY_CHECK_SQL = """
SELECT userid, count(*) AS offending_rows, max("count") AS max_count, min(dt) AS first_dt
FROM (SELECT DISTINCT * FROM user_ad_count)
WHERE "count" >= 30 AND userid NOT IN (SELECT userid FROM black_list WHERE userid IS NOT NULL)
GROUP BY userid"""

COUNTER_RECONCILIATION_SQL = """
WITH u AS (SELECT dt, adid, sum("count") AS n FROM (SELECT DISTINCT * FROM user_ad_count) GROUP BY ALL),
     a AS (SELECT dt, adid, sum("count") AS n FROM (SELECT DISTINCT * FROM area_city_ad_count) GROUP BY ALL)
SELECT dt, adid, CAST(coalesce(u.n, 0) AS BIGINT) AS by_user, CAST(coalesce(a.n, 0) AS BIGINT) AS by_area,
       CAST(coalesce(u.n, 0) - coalesce(a.n, 0) AS BIGINT) AS diff
FROM u FULL OUTER JOIN a USING (dt, adid)
WHERE coalesce(u.n, 0) <> coalesce(a.n, 0)"""

AD_MINUTE_OF_DAY_PROFILE_SQL = f"""WITH {accepted_cte()},
m AS (SELECT adid, hm, count(*) AS n FROM accepted GROUP BY ALL)
SELECT adid, string_agg(hm || '=' || n, ',' ORDER BY hm) AS series, CAST(sum(n) AS BIGINT) AS total
FROM m GROUP BY adid"""

AD_HOURLY_COUNTS_SQL = f"""WITH {accepted_cte()}
SELECT adid, date_trunc('hour', epoch_ms(ts)) AS hour, count(*) AS clicks,
       count(DISTINCT userid) AS users
FROM accepted GROUP BY ALL"""

AREA_CITY_AD_ROLLUP_SQL = f"""WITH {accepted_cte()}
SELECT dt, 'ad' AS level, area, city, adid, count(*) AS clicks FROM accepted GROUP BY dt, area, city, adid
UNION ALL SELECT dt, 'city', area, city, NULL, count(*) FROM accepted GROUP BY dt, area, city
UNION ALL SELECT dt, 'area', area, NULL, NULL, count(*) FROM accepted GROUP BY dt, area
UNION ALL SELECT dt, 'day', NULL, NULL, NULL, count(*) FROM accepted GROUP BY dt"""

USER_DAILY_ACTIVITY_SQL = f"""WITH {accepted_cte()},
per AS (SELECT dt, userid, adid, count(*) AS n FROM accepted GROUP BY ALL)
SELECT dt, userid, CAST(sum(n) AS BIGINT) AS clicks, count(*) AS ads, max(n) AS max_per_ad
FROM per GROUP BY dt, userid"""

AD_REACH_DAILY_SQL = f"""WITH {accepted_cte()}
SELECT dt, adid, count(*) AS clicks, count(DISTINCT userid) AS users FROM accepted GROUP BY ALL"""

TOP_ADS_PER_AREA_DAILY_SQL = f"""WITH {accepted_cte()},
per AS (SELECT dt, area, adid, count(*) AS clicks FROM accepted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt, area ORDER BY clicks DESC, adid) AS rank
           FROM per)
SELECT dt, area, CAST(rank AS INTEGER) AS rank, adid, clicks FROM ranked WHERE rank <= 10"""

DAILY_CLICK_SUMMARY_SQL = f"""WITH {accepted_cte()},
tagged AS (
  SELECT c.*, (c.userid IN (SELECT userid FROM listed)
               OR coalesce(c.batch_id > b.ban_batch, false)) AS is_dropped
  FROM clicks c LEFT JOIN bans b USING (userid))
SELECT dt, count(*) AS clicks, count(*) FILTER (WHERE NOT is_dropped) AS accepted,
       count(*) FILTER (WHERE is_dropped) AS dropped, count(DISTINCT userid) AS users,
       count(DISTINCT userid) FILTER (WHERE is_dropped) AS banned_users,
       count(DISTINCT adid) AS ads
FROM tagged GROUP BY dt"""

BLACKLIST_DROPPED_CLICKS_BY_AD_SQL = f"""WITH {accepted_cte()},
dropped AS (
  SELECT c.*, c.userid IN (SELECT userid FROM listed) AS prelisted
  FROM clicks c LEFT JOIN bans b USING (userid)
  WHERE c.userid IN (SELECT userid FROM listed) OR c.batch_id > b.ban_batch)
SELECT dt, adid, count(*) AS dropped, count(*) FILTER (WHERE prelisted) AS by_prelisted,
       count(*) FILTER (WHERE NOT prelisted) AS by_new_bans, count(DISTINCT userid) AS users
FROM dropped GROUP BY ALL"""

LATE_CLICK_DAY_CORRECTIONS_SQL = f"""WITH {accepted_cte()}
SELECT dt, adid, count(*) AS clicks, max(arrival_ts) AS last_arrival FROM accepted
WHERE dt < strftime(epoch_ms(epoch_us(arrival_ts) // 1000), '%Y-%m-%d') GROUP BY ALL"""

EXPORT_CLICK_LINES_SQL = f"""WITH {accepted_cte()}
SELECT topic, kafka_partition, kafka_offset,
       CAST(ts AS VARCHAR) || ' ' || area || ' ' || city || ' ' || userid || ' ' || adid AS line
FROM accepted"""

LATE_CLICK_REPORT_SQL = f"""WITH {CLICKS_CTE},
l AS (SELECT *, epoch_us(arrival_ts) // 1000 - ts AS lag_ms,
             strftime(epoch_ms(epoch_us(arrival_ts) // 1000), '%Y-%m-%d') AS arrival_date FROM clicks)
SELECT arrival_date, count(*) AS clicks, count(*) FILTER (WHERE lag_ms > 120000) AS late_2m,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_1h,
       count(*) FILTER (WHERE dt <> arrival_date) AS other_day,
       count(*) FILTER (WHERE lag_ms < 0) AS ahead
FROM l GROUP BY arrival_date"""

REPEATED_CLICK_PAYLOADS_SQL = """
WITH records AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM ad_click_log)
SELECT value, count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

CLICK_GEO_VALIDATION_SQL = f"""WITH {CLICKS_CTE}
SELECT area, city, count(*) AS clicks,
       city IN (SELECT city_name FROM ad_city) AS known_city,
       area IN (SELECT area FROM ad_city) AS known_area
FROM clicks
WHERE NOT EXISTS (SELECT 1 FROM ad_city d WHERE d.city_name = clicks.city AND d.area = clicks.area)
GROUP BY area, city"""

OFFSET_GAP_AUDIT_SQL = """
SELECT topic, kafka_partition, count(DISTINCT kafka_offset) AS records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS extra_rows,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ad_click_log GROUP BY ALL"""

INGEST_MINUTE_STATS_SQL = f"""WITH {RECORDS_CTE}
SELECT date_trunc('minute', epoch_ms(epoch_us(arrival_ts) // 1000)) AS minute, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL OR n_fields < 5 OR ts_value IS NULL) AS rejected,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes,
       CAST(coalesce(max(octet_length(encode(value))), 0) AS BIGINT) AS max_bytes
FROM checked GROUP BY ALL"""

CLICK_AUDIT_SAMPLE_SQL = f"""WITH {CLICKS_CTE}
SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts, dt, area, city, userid, adid
FROM clicks
WHERE CAST(('0x' || substr(md5(topic || ':' || CAST(kafka_partition AS VARCHAR) || ':'
                                || CAST(kafka_offset AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 100"""

CITY_SHARE_VS_WEIGHT_SQL = f"""WITH {CLICKS_CTE},
per AS (SELECT d.city_id, count(c.userid) AS clicks
        FROM ad_city d LEFT JOIN clicks c ON c.city = d.city_name AND c.area = d.area
        GROUP BY d.city_id),
m AS (SELECT sum(clicks) AS m FROM per)
SELECT d.city_id, d.city_name, d.area, per.clicks,
       CASE WHEN m.m > 0 THEN per.clicks / m.m ELSE 0.0 END AS observed_share,
       d.weight / (SELECT sum(weight) FROM ad_city) AS expected_share
FROM ad_city d JOIN per USING (city_id), m"""

WEIGHTED_ASSIGNMENT_SQL = f"""WITH {CLICKS_CTE},
ranges AS (SELECT *, sum(weight) OVER (ORDER BY city_id) - weight AS lo,
                     sum(weight) OVER (ORDER BY city_id) AS hi FROM ad_city),
users AS (SELECT DISTINCT userid FROM clicks),
slots AS (SELECT userid,
                 CAST(('0x' || substr(md5('42:' || userid), 1, 8)) AS BIGINT)
                   % (SELECT sum(weight) FROM ad_city) AS slot FROM users)
SELECT s.userid, r.city_id, r.city_name, r.area FROM slots s JOIN ranges r
ON s.slot >= r.lo AND s.slot < r.hi"""

AD_TREND_LATEST_SQL = f"""WITH {accepted_cte()},
e AS (SELECT (max(batch_id) + 1) * 3000 AS end_ms FROM split),
recent AS (SELECT a.* FROM accepted a, e
           WHERE epoch_us(a.arrival_ts) // 1000 >= e.end_ms - 120000
             AND epoch_us(a.arrival_ts) // 1000 < e.end_ms),
m AS (SELECT adid, hm, count(*) AS n FROM recent GROUP BY ALL)
SELECT adid, string_agg(hm || '=' || n, ',' ORDER BY hm) AS series FROM m GROUP BY adid"""

AD_MINUTE_COUNT_SQL = f"""WITH {accepted_cte()},
expanded AS (
  SELECT adid, hm, unnest(range((epoch_us(arrival_ts) // 1000) // 3000 + 1,
                                (epoch_us(arrival_ts) // 1000) // 3000 + 41)) AS end_slot
  FROM accepted)
SELECT epoch_ms(end_slot * 3000) AS window_end, adid, hm, count(*) AS "count"
FROM expanded GROUP BY ALL"""

BLACKLIST_THRESHOLD_SWEEP_SQL = f"""WITH {CLICKS_CTE},
listed AS (SELECT DISTINCT userid FROM black_list WHERE userid IS NOT NULL),
stored AS (SELECT dt, userid, adid, max("count") AS stored FROM user_ad_count GROUP BY ALL),
key_batches AS (SELECT dt, userid, adid, batch_id, count(*) AS n FROM clicks
                WHERE userid NOT IN (SELECT userid FROM listed) GROUP BY ALL),
running AS (SELECT k.*, coalesce(s.stored, 0)
                 + sum(n) OVER (PARTITION BY k.dt, k.userid, k.adid ORDER BY k.batch_id) AS total
            FROM key_batches k LEFT JOIN stored s USING (dt, userid, adid)),
levels AS (SELECT unnest([5, 10, 20, 30, 50, 100]) AS threshold),
bans AS (SELECT l.threshold, r.userid, min(r.batch_id) AS ban_batch
         FROM levels l JOIN running r ON r.total >= l.threshold GROUP BY ALL),
outcome AS (
  SELECT l.threshold, count(*) AS clicks,
         count(*) FILTER (WHERE c.userid IN (SELECT userid FROM listed)
                          OR c.batch_id > b.ban_batch) AS dropped
  FROM levels l CROSS JOIN clicks c
  LEFT JOIN bans b ON b.threshold = l.threshold AND b.userid = c.userid
  GROUP BY l.threshold)
SELECT CAST(o.threshold AS BIGINT) AS threshold, o.clicks, o.clicks - o.dropped AS accepted,
       o.dropped, (SELECT count(*) FROM bans b WHERE b.threshold = o.threshold) AS new_bans,
       (SELECT max(ban_batch) FROM bans b WHERE b.threshold = o.threshold) AS last_ban_batch
FROM outcome o"""

ADDITIVE_UPSERT_SQL = f"""WITH {CLICKS_CTE},
area_stored AS (SELECT dt, area, city, adid, max("count") AS n FROM area_city_ad_count GROUP BY ALL)
SELECT dt, area, city, adid, CAST(sum(n) AS BIGINT) AS "count" FROM (
  SELECT * FROM area_stored
  UNION ALL SELECT dt, area, city, adid, 1 FROM clicks) GROUP BY ALL"""

STORED_AREA_ROWS_SQL = """SELECT dt, area, city, adid, "count" FROM area_city_ad_count"""

PUBLISH_CLICK_LINES_SQL = f"""WITH {accepted_cte()}
SELECT CAST(NULL AS VARCHAR) AS key,
       CAST(ts AS VARCHAR) || ' ' || area || ' ' || city || ' ' || userid || ' ' || adid AS value
FROM accepted"""

TOTALS_RETENTION_SQL = f"""WITH {accepted_cte()},
totals AS (
  SELECT dt, userid, adid, CAST(sum(n) AS BIGINT) AS "count" FROM (
    SELECT dt, userid, adid, stored AS n FROM stored
    UNION ALL SELECT dt, userid, adid, 1 FROM accepted) GROUP BY ALL),
cutoff AS (SELECT strftime(CAST(max(dt) AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d') AS c FROM accepted)
SELECT t.* FROM totals t, cutoff WHERE t.dt >= cutoff.c"""

RECENT_AD_TREND_SQL = f"""WITH {accepted_cte()},
expanded AS (
  SELECT adid, hm, unnest(range((epoch_us(arrival_ts) // 1000) // 3000 + 1,
                                (epoch_us(arrival_ts) // 1000) // 3000 + 41)) AS end_slot
  FROM accepted),
m AS (SELECT end_slot, adid, hm, count(*) AS n FROM expanded GROUP BY ALL)
SELECT epoch_ms(end_slot * 3000 - 120000) AS window_start, epoch_ms(end_slot * 3000) AS window_end,
       adid, string_agg(hm || '=' || n, ',' ORDER BY hm) AS series
FROM m GROUP BY end_slot, adid"""

USER_SESSIONS_SQL = f"""WITH {accepted_cte()},
per_minute AS (
  SELECT userid, CAST(floor(ts / 60000.0) AS BIGINT) AS minute, count(*) AS n,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM accepted GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(minute) OVER w IS NULL OR minute - lag(minute) OVER w > 30
                 THEN 1 ELSE 0 END AS new_session
  FROM per_minute WINDOW w AS (PARTITION BY userid ORDER BY minute)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY minute) AS session FROM flagged)
SELECT userid, epoch_ms(min(first_ts)) AS session_start, epoch_ms(max(last_ts)) AS session_end,
       CAST(sum(n) AS BIGINT) AS clicks, count(*) AS active_minutes
FROM numbered GROUP BY userid, session"""

AREA_DAILY_TREND_SQL = f"""WITH {accepted_cte()},
per_day AS (SELECT area, dt, count(*) AS clicks FROM accepted GROUP BY ALL)
SELECT area, dt, clicks,
       lag(dt) OVER (PARTITION BY area ORDER BY dt) AS previous_dt,
       lag(clicks) OVER (PARTITION BY area ORDER BY dt) AS previous_clicks,
       clicks - lag(clicks) OVER (PARTITION BY area ORDER BY dt) AS change
FROM per_day"""

BLACKLIST_BAN_LATENCY_SQL = f"""WITH {accepted_cte()},
ordered AS (
  SELECT a.userid, b.ban_batch, a.arrival_ts,
         coalesce(s.stored, 0)
           + row_number() OVER (PARTITION BY a.dt, a.userid, a.adid ORDER BY a.batch_id, a.arrival_ts) AS reached,
         a.batch_id
  FROM accepted a JOIN bans b USING (userid) LEFT JOIN stored s USING (dt, userid, adid))
SELECT userid, ban_batch, min(arrival_ts) AS crossed_at,
       (ban_batch + 1) * 3000 - epoch_us(min(arrival_ts)) // 1000 AS latency_ms
FROM ordered WHERE batch_id = ban_batch AND reached >= 30 GROUP BY userid, ban_batch"""
