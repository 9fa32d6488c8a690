r"""DuckDB statements of the jobs, straight from their definitions, for checking results.

Each constant is one complete statement over views named after the landing tables
(``behavior_events``, ``behavior_lines``, ``access_lines``). They take the direct route the
Spark jobs avoid at scale: lateness uses a window over the whole arrival order, and parsing is
restated with DuckDB's own string functions, so the two implementations share no code.
Timestamps come out as TIMESTAMP WITH TIME ZONE built from epoch values.
"""

# Characters U+0000 to U+0020 stripped from both ends of a field.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_SIGNED = "[+-]?[0-9]+"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _strict(x: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_SIGNED}') THEN TRY_CAST({x} AS {sql_type}) END"


# Parsed behaviour lines: every line, its typed fields and a reason (null when well-formed).
BEHAVIOR_PARSED_CTE = f"""
behavior_split AS (
  SELECT seq, received_at, source, line, string_split(rtrim(line, ','), ',') AS f
  FROM behavior_lines
), behavior_fields AS (
  SELECT seq, received_at, source, line, len(f) AS n,
         {_trim('f[1]')} AS f1, {_trim('f[2]')} AS f2, {_trim('f[3]')} AS f3,
         {_trim('f[4]')} AS f4, {_trim('f[5]')} AS f5
  FROM behavior_split
), behavior_typed AS (
  SELECT seq, received_at, source, line, n, f4,
         {_strict('f1', 'BIGINT')} AS user_id, {_strict('f2', 'BIGINT')} AS item_id,
         {_strict('f3', 'INTEGER')} AS category_id, {_strict('f5', 'BIGINT')} AS secs
  FROM behavior_fields
), behavior_parsed AS (
  SELECT seq, received_at, source, line, user_id, item_id, category_id, f4 AS behavior,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(secs) END AS ts,
         CASE WHEN n < 5 THEN 'too few fields'
              WHEN user_id IS NULL THEN 'user_id is not a BIGINT'
              WHEN item_id IS NULL THEN 'item_id is not a BIGINT'
              WHEN category_id IS NULL THEN 'category_id is not an INT'
              WHEN secs IS NULL THEN 'timestamp is not whole epoch seconds'
              WHEN secs NOT BETWEEN -62135596800 AND 253402300799 THEN 'timestamp outside years 1 to 9999'
         END AS reason
  FROM behavior_typed
), behavior_ok AS (
  SELECT seq, received_at, source, user_id, item_id, category_id, behavior, ts
  FROM behavior_parsed WHERE reason IS NULL
)"""

# Parsed access-log lines: every line, its typed tokens and a reason.
ACCESS_PARSED_CTE = f"""
access_split AS (
  SELECT seq, received_at, source, line, string_split(rtrim(line, ' '), ' ') AS t
  FROM access_lines
), access_tokens AS (
  SELECT seq, received_at, source, line, len(t) AS n,
         {_trim('t[1]')} AS ip, {_trim('t[2]')} AS user_id, {_trim('t[4]')} AS tm,
         {_trim('t[6]')} AS method, {_trim('t[7]')} AS url
  FROM access_split
), access_parsed AS (
  SELECT seq, received_at, source, line, ip, user_id, method, url, n,
         to_timestamp(epoch(CASE
           WHEN regexp_full_match(tm, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND substr(tm, 7, 4) <> '0000'
             THEN try_strptime(tm, '%d/%m/%Y:%H:%M:%S')
           WHEN regexp_full_match(tm, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(substr(tm, 1, 6) || '20' || substr(tm, 7), '%d/%m/%Y:%H:%M:%S')
         END)::BIGINT) AS ts
  FROM access_tokens
), access_checked AS (
  SELECT *, CASE WHEN n < 7 THEN 'too few tokens'
                 WHEN ts IS NULL THEN 'time is not dd/MM/yyyy:HH:mm:ss' END AS reason
  FROM access_parsed
), access_ok AS (
  SELECT seq, received_at, source, ip, user_id, ts, method, url
  FROM access_checked WHERE reason IS NULL
)"""

INGEST_BEHAVIOR_SQL = f"WITH {BEHAVIOR_PARSED_CTE} SELECT * FROM behavior_ok"

BEHAVIOR_BAD_LINES_SQL = f"""WITH {BEHAVIOR_PARSED_CTE}
SELECT seq, received_at, source, line, reason FROM behavior_parsed WHERE reason IS NOT NULL"""

INGEST_ACCESS_LOG_SQL = f"WITH {ACCESS_PARSED_CTE} SELECT * FROM access_ok"

ACCESS_LOG_BAD_LINES_SQL = f"""WITH {ACCESS_PARSED_CTE}
SELECT seq, received_at, source, line, reason FROM access_checked WHERE reason IS NOT NULL"""

INGEST_SOURCE_AUDIT_SQL = f"""WITH {BEHAVIOR_PARSED_CTE}, {ACCESS_PARSED_CTE}
SELECT 'behavior' AS feed, source, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS parsed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM behavior_parsed GROUP BY source
UNION ALL
SELECT 'access', source, count(*), count(*) FILTER (WHERE reason IS NULL),
       count(*) FILTER (WHERE reason IS NOT NULL)
FROM access_checked GROUP BY source"""

FILTER_GET_REQUESTS_SQL = f"WITH {ACCESS_PARSED_CTE} SELECT * FROM access_ok WHERE method = 'GET'"

NON_ASSET_REQUESTS_SQL = f"""WITH {ACCESS_PARSED_CTE}
SELECT * FROM access_ok
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js'))"""

FILTER_PAGE_VIEWS_SQL = "SELECT * FROM behavior_events WHERE behavior = 'pv'"

VALIDATE_BEHAVIOR_EVENTS_SQL = """
SELECT DISTINCT seq,
       CASE WHEN ts IS NULL THEN 'null_ts'
            WHEN item_id IS NULL THEN 'null_item'
            WHEN behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'bad_behavior'
       END AS reason
FROM behavior_events
WHERE ts IS NULL OR item_id IS NULL OR behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')"""


def _window_counts(source: str, key: str, size: int, slide: int, where: str) -> str:
    """Counts per key and window: every row expanded into its size/slide windows."""
    key_select = f"{key}, " if key else ""
    key_group = f"{key}, " if key else ""
    return f"""
SELECT {key_select}to_timestamp(end_s) AS window_end, count(*) AS cnt
FROM (
  SELECT *, (CAST(floor(epoch(ts) / {slide}) AS BIGINT) + i) * {slide} AS end_s
  FROM {source}, range(1, {size // slide} + 1) r(i)
  WHERE ts IS NOT NULL AND {where}
) GROUP BY {key_group}end_s"""


def _top(counts: str, partition: str, key: str, n: int | None, columns: str) -> str:
    cut = f"WHERE row_num <= {n}" if n else ""
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY cnt DESC, {key}) AS row_num
  FROM ({counts})
) {cut}"""


_VIEW = "behavior = 'pv' AND item_id IS NOT NULL"
_RANKING_ITEMS = "window_end, row_num, item_id, cnt"
_RANKING_URLS = "window_end, row_num, url, cnt"

ITEM_WINDOW_COUNTS_SQL = _window_counts("behavior_events", "item_id", 60, 5, _VIEW)
ITEM_WINDOW_COUNTS_HOURLY_SQL = _window_counts("behavior_events", "item_id", 3600, 300, _VIEW)
ITEM_WINDOW_RANKS_SQL = _top(ITEM_WINDOW_COUNTS_SQL, "window_end", "item_id", None, _RANKING_ITEMS)
TOP_ITEMS_PER_WINDOW_SQL = _top(ITEM_WINDOW_COUNTS_SQL, "window_end", "item_id", 5, _RANKING_ITEMS)
TOP_ITEMS_HOURLY_SQL = _top(ITEM_WINDOW_COUNTS_HOURLY_SQL, "window_end", "item_id", 5, _RANKING_ITEMS)
TOP_ITEMS_DAILY_SQL = _top(_window_counts("behavior_events", "item_id", 86400, 86400, _VIEW),
                           "window_end", "item_id", 5, _RANKING_ITEMS)
TOP_ITEMS_PER_CATEGORY_HOURLY_SQL = _top(
    _window_counts("behavior_events", "category_id, item_id", 3600, 3600, _VIEW + " AND category_id IS NOT NULL"),
    "window_end, category_id", "item_id", 5, "window_end, category_id, row_num, item_id, cnt")
TOP_CATEGORIES_HOURLY_SQL = _top(
    _window_counts("behavior_events", "category_id", 3600, 3600, "behavior = 'pv' AND category_id IS NOT NULL"),
    "window_end", "category_id", 5, "window_end, row_num, category_id, cnt")
TOP_BOUGHT_ITEMS_HOURLY_SQL = _top(
    _window_counts("behavior_events", "item_id", 3600, 3600, "behavior = 'buy' AND item_id IS NOT NULL"),
    "window_end", "item_id", 5, _RANKING_ITEMS)
HOT_USERS_HOURLY_SQL = _top(_window_counts("behavior_events", "user_id", 3600, 3600, "true"),
                            "window_end", "user_id", 5, "window_end, row_num, user_id, cnt")
HOURLY_PAGE_VIEW_TOTALS_SQL = _window_counts("behavior_events", "", 3600, 3600, "behavior = 'pv'")
HOURLY_COUNTS_BY_BEHAVIOR_SQL = f"""
SELECT window_end, behavior, cnt FROM ({_window_counts("behavior_events", "behavior", 3600, 3600, "true")})"""
UNIQUE_VISITORS_HOURLY_SQL = """
SELECT to_timestamp((CAST(floor(epoch(ts) / 3600) AS BIGINT) + 1) * 3600) AS window_end,
       count(DISTINCT user_id) AS users
FROM behavior_events WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY 1"""
CONVERSION_FUNNEL_HOURLY_SQL = """
WITH per_user AS (
  SELECT to_timestamp((CAST(floor(epoch(ts) / 3600) AS BIGINT) + 1) * 3600) AS window_end, user_id,
         bool_or(behavior = 'pv') AS pv, bool_or(behavior = 'cart') AS cart,
         bool_or(behavior = 'fav') AS fav, bool_or(behavior = 'buy') AS buy
  FROM behavior_events
  WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1, 2
)
SELECT window_end, count(*) FILTER (WHERE pv) AS viewers, count(*) FILTER (WHERE cart) AS carters,
       count(*) FILTER (WHERE fav) AS favourers, count(*) FILTER (WHERE buy) AS buyers,
       count(*) FILTER (WHERE pv AND buy) AS viewers_who_bought,
       CASE WHEN count(*) FILTER (WHERE pv) > 0
            THEN (count(*) FILTER (WHERE pv AND buy))::DOUBLE / count(*) FILTER (WHERE pv) END AS view_to_buy
FROM per_user GROUP BY 1"""
PUBLISH_HOT_ITEMS_SQL = f"""
SELECT CAST(window_end AT TIME ZONE 'UTC' AS DATE) AS day, window_end, row_num, item_id, cnt
FROM ({TOP_ITEMS_PER_WINDOW_SQL})"""


def _seen_events() -> str:
    """Typed events with ``seen``: the largest ts among rows with a ts that arrived strictly
    earlier in (arrived_at, seq) order; copies of a row (one seq) are not earlier than each other."""
    return """
event_seen AS (
  SELECT seq, max(ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM (SELECT DISTINCT seq, arrived_at, ts FROM behavior_events WHERE ts IS NOT NULL)
), events_seen AS (
  SELECT e.*, s.seen FROM behavior_events e JOIN event_seen s USING (seq) WHERE e.ts IS NOT NULL
)"""


def _seen_lines(parsed: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT *, max(ts) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM {parsed}
)"""


def _on_time_counts(source: str, key: str, size: int, slide: int, horizon: int, where: str) -> str:
    key_select = f"{key}, " if key else ""
    return f"""
SELECT {key_select}to_timestamp(end_s) AS window_end, count(*) AS cnt
FROM (
  SELECT *, (CAST(floor(epoch(ts) / {slide}) AS BIGINT) + i) * {slide} AS end_s
  FROM {source}, range(1, {size // slide} + 1) r(i)
  WHERE {where}
) WHERE seen IS NULL OR epoch(seen) < end_s + {horizon}
GROUP BY {key_select}end_s"""


def _last_end(size: int, slide: int) -> str:
    return f"(CAST(floor(epoch(ts) / {slide}) AS BIGINT) * {slide} + {size})"


ITEM_COUNTS_ON_TIME_SQL = f"""WITH {_seen_events()}
{_on_time_counts("events_seen", "item_id", 60, 5, 0, _VIEW)}"""

LATE_ITEM_VIEWS_SQL = f"""WITH {_seen_events()}
SELECT seq, user_id, item_id, category_id, behavior, ts, arrived_at FROM events_seen
WHERE {_VIEW} AND seen IS NOT NULL AND epoch(seen) >= {_last_end(60, 5)}"""

PAGE_VIEWS_WITH_LATENESS_SQL = f"""WITH {_seen_events()}
{_on_time_counts("events_seen", "", 3600, 3600, 60, "behavior = 'pv'")}"""

LATE_PAGE_VIEWS_SQL = f"""WITH {_seen_events()}
SELECT seq, user_id, item_id, category_id, behavior, ts, arrived_at FROM events_seen
WHERE behavior = 'pv' AND seen IS NOT NULL AND epoch(seen) >= {_last_end(3600, 3600)} + 60"""

_FEED_SEEN = f"WITH {BEHAVIOR_PARSED_CTE}, {_seen_lines('behavior_ok', 'feed_seen')}"

HOT_ITEMS_SQL = f"""{_FEED_SEEN}
{_top(_on_time_counts("feed_seen", "item_id", 60, 5, 0, "behavior = 'pv'"), "window_end", "item_id", 5, _RANKING_ITEMS)}"""

HOT_ITEMS_HOURLY_SQL = f"""{_FEED_SEEN}
{_top(_on_time_counts("feed_seen", "item_id", 3600, 300, 0, "behavior = 'pv'"), "window_end", "item_id", 5, _RANKING_ITEMS)}"""

PAGE_VIEWS_HOURLY_SQL = f"""{_FEED_SEEN}
{_on_time_counts("feed_seen", "", 3600, 3600, 60, "behavior = 'pv'")}"""


def _report(ranking: str, key: str) -> str:
    return f"""
SELECT window_end,
       'window_end=' || strftime(make_timestamp(CAST(epoch(window_end) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
       || chr(10) || string_agg('No' || row_num || ': {key}=' || {key} || ' views=' || cnt, chr(10) ORDER BY row_num)
       AS report
FROM ({ranking}) GROUP BY window_end"""


HOT_ITEMS_REPORT_SQL = f"""{_FEED_SEEN}
{_report(_top(_on_time_counts("feed_seen", "item_id", 60, 5, 0, "behavior = 'pv'"), "window_end", "item_id", 5, _RANKING_ITEMS), "item_id")}"""

_GET = "method = 'GET'"
_PAGE = "method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js'))"
_ACCESS = f"WITH {ACCESS_PARSED_CTE}"
_ACCESS_SEEN = f"WITH {ACCESS_PARSED_CTE}, {_seen_lines('access_ok', 'log_seen')}"

PAGE_WINDOW_COUNTS_SQL = f"{_ACCESS} {_window_counts('access_ok', 'url', 10, 5, _GET)}"
PAGE_WINDOW_RANKS_SQL = f"{_ACCESS} {_top(_window_counts('access_ok', 'url', 10, 5, _GET), 'window_end', 'url', None, _RANKING_URLS)}"
TOP_PAGES_HOURLY_SQL = f"{_ACCESS} {_top(_window_counts('access_ok', 'url', 3600, 3600, _GET), 'window_end', 'url', 5, _RANKING_URLS)}"
HOT_CLIENTS_SQL = f"{_ACCESS} {_top(_window_counts('access_ok', 'ip', 60, 60, 'true'), 'window_end', 'ip', 5, 'window_end, row_num, ip, cnt')}"
HOURLY_REQUESTS_BY_METHOD_SQL = f"""{_ACCESS}
SELECT window_end, method, cnt FROM ({_window_counts('access_ok', 'method', 3600, 3600, 'true')})"""

PAGE_COUNTS_WITH_LATENESS_SQL = f"{_ACCESS_SEEN} {_on_time_counts('log_seen', 'url', 10, 5, 61, _GET)}"
HOT_PAGES_SQL = f"{_ACCESS_SEEN} {_top(_on_time_counts('log_seen', 'url', 10, 5, 61, _GET), 'window_end', 'url', 5, _RANKING_URLS)}"
HOT_PAGES_NO_ASSETS_SQL = f"{_ACCESS_SEEN} {_top(_on_time_counts('log_seen', 'url', 10, 5, 61, _PAGE), 'window_end', 'url', 5, _RANKING_URLS)}"
HOT_PAGES_REPORT_SQL = f"{_ACCESS_SEEN} {_report(_top(_on_time_counts('log_seen', 'url', 10, 5, 61, _GET), 'window_end', 'url', 5, _RANKING_URLS), 'url')}"

_LATE_GET = f"seen IS NOT NULL AND epoch(seen) >= {_last_end(10, 5)} + 61"

LATE_EVENTS_SQL = f"""{_ACCESS_SEEN}
SELECT seq, ip, user_id, ts, method, url FROM log_seen WHERE {_GET} AND {_LATE_GET}"""

LATE_RATE_HOURLY_SQL = f"""{_ACCESS_SEEN}
SELECT to_timestamp(CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE {_LATE_GET}) AS late
FROM log_seen WHERE {_GET} GROUP BY 1"""

# Streams replayed to their end give their batch counterparts' tables.
ON_TIME_HOT_ITEMS_SQL = f"""WITH {_seen_events()}
{_top(_on_time_counts("events_seen", "item_id", 60, 5, 0, _VIEW), "window_end", "item_id", 5, _RANKING_ITEMS)}"""

ON_TIME_HOT_ITEMS_HOURLY_SQL = f"""WITH {_seen_events()}
{_top(_on_time_counts("events_seen", "item_id", 3600, 300, 0, _VIEW), "window_end", "item_id", 5, _RANKING_ITEMS)}"""

DISTINCT_EVENTS_BY_SEQ_SQL = "SELECT DISTINCT * FROM behavior_events"

USER_SESSIONS_SQL = """
WITH once AS (
  SELECT DISTINCT seq, user_id, ts, behavior FROM behavior_events WHERE ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM once
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, session"""

ABANDONED_CARTS_SQL = """
WITH carts AS (
  SELECT user_id, item_id, max(ts) AS carted_at FROM behavior_events
  WHERE behavior = 'cart' AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, item_id
)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM behavior_events b
  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.carted_at)"""

ALSO_BOUGHT_ITEMS_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, item_id FROM behavior_events WHERE behavior = 'buy' AND item_id IS NOT NULL
), pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS users
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS row_num, other_item_id, users
FROM pairs QUALIFY row_num <= 5"""

PAGE_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT url AS to_url, ts - lag(ts) OVER visits AS gap, lag(url) OVER visits AS from_url
  FROM ({NON_ASSET_REQUESTS_SQL}) WINDOW visits AS (PARTITION BY ip ORDER BY ts, received_at, seq)
)
SELECT from_url, to_url, count(*) AS cnt FROM steps WHERE gap <= INTERVAL 30 MINUTE GROUP BY from_url, to_url"""

APP_BOT_SHARE_HOURLY_SQL = f"""
WITH busy AS (
  SELECT DISTINCT date_trunc('hour', window_end - INTERVAL 60 SECOND) AS hour_start, ip FROM ({HOT_CLIENTS_SQL})
), requests AS (
  SELECT date_trunc('hour', ts) AS hour_start, ip FROM ({INGEST_ACCESS_LOG_SQL})
)
SELECT r.hour_start, count(*) AS requests, count(b.ip) AS busy_requests, count(b.ip) / count(*) AS share
FROM requests r LEFT JOIN busy b ON r.hour_start = b.hour_start AND r.ip = b.ip GROUP BY r.hour_start"""

FAILING_PAGES_SQL = f"""WITH {ACCESS_PARSED_CTE}, answered AS (
  SELECT url, {_trim("string_split(rtrim(line, ' '), ' ')[9]")} AS status FROM access_checked WHERE reason IS NULL
)
SELECT url, count(*) AS responses, count(*) FILTER (status[1] = '4') AS client_errors,
       count(*) FILTER (status[1] = '5') AS server_errors
FROM answered WHERE regexp_full_match(status, '[0-9]{{3}}') GROUP BY url HAVING client_errors + server_errors > 0"""

USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM behavior_events WHERE ts IS NOT NULL
), firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, date_diff('day', first_day, day) AS days_later, count(*) AS users, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY ALL"""

BUYER_SEGMENTS_SQL = """
WITH buyers AS (
  SELECT user_id, max(ts) AS last_buy, count(DISTINCT seq) AS buys
  FROM behavior_events WHERE behavior = 'buy' AND ts IS NOT NULL GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_buy) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY buys) - 1) // count(*) OVER () AS frequency_score
FROM buyers"""

PURCHASE_PATHS_SQL = """
WITH events AS (SELECT * FROM behavior_events WHERE item_id IS NOT NULL AND ts IS NOT NULL),
purchases AS (SELECT user_id, item_id, min(ts) AS bought FROM events WHERE behavior = 'buy' GROUP BY ALL),
steps AS (
  SELECT user_id, item_id, bought, count(*) FILTER (behavior = 'pv') > 0 AS viewed,
         count(*) FILTER (behavior = 'fav') > 0 AS faved, count(*) FILTER (behavior = 'cart') > 0 AS carted,
         min(e.ts) FILTER (behavior IN ('pv', 'fav', 'cart')) AS first_step
  FROM purchases JOIN events e USING (user_id, item_id) WHERE e.ts <= bought GROUP BY ALL
)
SELECT viewed, faved, carted, count(*) AS purchases, median(epoch(bought) - epoch(first_step)) AS median_seconds
FROM steps GROUP BY ALL"""

# Only for feeds without a line feed inside a line.
INGEST_BEHAVIOR_FILES_SQL = f"""WITH {BEHAVIOR_PARSED_CTE}, numbered AS (
  SELECT *, row_number() OVER (ORDER BY received_at, seq) AS line_no FROM behavior_parsed
)
SELECT line_no, user_id, item_id, category_id, behavior, ts FROM numbered WHERE reason IS NULL"""

STREAM_ACCESS_LOG_FILES_SQL = f"""WITH {ACCESS_PARSED_CTE}, placed AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS file_day,
         row_number() OVER (PARTITION BY source, CAST(received_at AT TIME ZONE 'UTC' AS DATE) ORDER BY received_at, seq) AS line_no
  FROM access_checked
)
SELECT source, file_day, line_no, ip, user_id, ts, method, url FROM placed WHERE reason IS NULL"""
