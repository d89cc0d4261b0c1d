"""Independent statements, in DuckDB SQL, of what the queries return.

Each entry states a query's result directly over the Parquet tables
(registered as views under their names, session time zone UTC), without the
Spark plan, so tests can compare the two.  DuckDB's JSON functions report
the JSON type of every field, which checks the decoding rules independently
of the Spark decoder.  Queries without an exact statement here (encoding
floats, maps, arrival order, SQL scripts) are checked by round trips and
properties in the tests instead.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

SEEK_T = "TIMESTAMPTZ '2025-03-10 00:00:00+00'"
RANGE_END = "TIMESTAMPTZ '2025-03-12 00:00:00+00'"
LOOKBACK_START = "TIMESTAMPTZ '2025-03-16 10:00:00+00'"
LOOKBACK_NOW = "TIMESTAMPTZ '2025-03-16 12:00:00+00'"
EXPORT_START = "TIMESTAMPTZ '2025-03-10 02:26:00+00'"
EXPORT_END = "TIMESTAMPTZ '2025-03-10 02:28:00+00'"

RECORDS = "SELECT DISTINCT * FROM start_log"


def _seek_from(log: str, t: str) -> str:
    """Records of ``log`` at or after each partition's first offset stamped at or after ``t``."""
    return f"""
    WITH recs AS (SELECT DISTINCT * FROM ({log})),
    seek AS (SELECT topic, "partition", min("offset") AS s FROM recs WHERE "timestamp" >= {t} GROUP BY ALL)
    SELECT r.topic, r."partition", r."offset", r."timestamp", r."key", r."value"
    FROM recs r JOIN seek USING (topic, "partition") WHERE r."offset" >= seek.s"""


APP_START = "SELECT * FROM start_log WHERE topic = 'app_start'"
APP_START_V2 = "SELECT * FROM start_log WHERE topic = 'app_start_v2'"

TEXT_FIELDS = [
    "mid_id", "version_code", "version_name", "lang", "source", "os", "area", "model", "brand",
    "sdk_version", "gmail", "height_width", "network",
]
ALL_FIELDS = [
    "mid_id", "user_id", "version_code", "version_name", "lang", "source", "os", "area", "model",
    "brand", "sdk_version", "gmail", "height_width", "app_time", "network", "lng", "lat",
]


_RFC = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})'")


def _decoded(source: str, app_time: str, fields: list[str], strict: bool) -> str:
    """Every distinct record of ``source`` with typed fields and a reject reason."""
    def jt(f):
        return f"json_type(jj, '$.{f}')"

    def js(f):
        return f"json_extract_string(jj, '$.{f}')"

    cols, bad = [], []
    for f in fields:
        t = jt(f)
        if f in TEXT_FIELDS:
            cols.append(f"CASE WHEN {t} IN ('OBJECT', 'ARRAY') THEN NULL ELSE {js(f)} END AS {f}")
            bad.append(f"{t} IN ('OBJECT', 'ARRAY')")
        elif f == "user_id" or (f == "app_time" and app_time == "epoch"):
            typ = "INTEGER" if f == "user_id" else "BIGINT"
            ok = (f"(({t} = 'VARCHAR' AND regexp_full_match({js(f)}, '-?[0-9]+')) OR {t} IN ('BIGINT', 'UBIGINT'))"
                  f" AND TRY_CAST({js(f)} AS {typ}) IS NOT NULL")
            cols.append(f"CASE WHEN {ok} THEN TRY_CAST({js(f)} AS {typ}) END AS {f}")
            bad.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({ok}))")
        elif f in ("lng", "lat"):
            ok = (f"(({t} = 'VARCHAR' AND regexp_full_match({js(f)}, '-?[0-9]+(\\.[0-9]+)?')) "
                  f"OR {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))")
            cols.append(f"CASE WHEN {ok} THEN CAST({js(f)} AS FLOAT) END AS {f}")
            bad.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({ok}))")
        elif f == "app_time":
            rfc = f"{t} = 'VARCHAR' AND regexp_full_match({js(f)}, {_RFC})"
            val = f"CASE WHEN {rfc} THEN TRY_CAST({js(f)} AS TIMESTAMPTZ) END"
            cols.append(f"{val} AS {f}")
            bad.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({val}) IS NULL)")
    missing = (
        "len(list_filter([" + ", ".join(f"'{f}'" for f in fields) + "], lambda k: NOT list_contains(json_keys(jj), k))) > 0"
        if strict else "FALSE"
    )
    absent = [f"NOT list_contains(json_keys(jj), '{f}')" if strict else "FALSE" for f in fields]
    faults = ", ".join(f"CASE WHEN coalesce({b}, FALSE) OR {a} THEN '{f}' END" for f, a, b in zip(fields, absent, bad))
    return f"""
    SELECT topic, "partition", "offset", value, list_filter([{faults}], lambda f: f IS NOT NULL) AS faults,
           CASE WHEN m THEN 'malformed' WHEN {missing} THEN 'missing field'
                WHEN {' OR '.join(bad)} THEN 'bad value' END AS reason,
           {', '.join(cols)}
    FROM (
      SELECT *, CASE WHEN m THEN '{{}}' ELSE value END AS jj FROM (
        SELECT *, (value IS NULL OR NOT coalesce(json_valid(value), FALSE)
                   OR json_type(CASE WHEN json_valid(value) THEN value ELSE '{{}}' END) <> 'OBJECT') AS m
        FROM (SELECT DISTINCT topic, "partition", "offset", value FROM ({source}))))"""


ISO_FIELDS = [f for f in ALL_FIELDS if f != "gmail"]


def _epoch_sink(source: str) -> str:
    return f"""
    SELECT mid_id, user_id, make_timestamp(app_time * 1000) AS event_time_test
    FROM ({_decoded(source, 'epoch', ALL_FIELDS, False)}) WHERE reason IS NULL"""


# ---------------------------------------------------------------- replay

DEDUPE_ARCHIVE_RECORDS = RECORDS

SCAN_ASSIGNED_PARTITIONS = f"SELECT * FROM ({RECORDS}) WHERE topic = 'app_start' AND \"partition\" % 8 IN (0, 1)"

OFFSETS_FOR_TIMESTAMP = f"""
WITH logs AS (SELECT * FROM start_log UNION ALL SELECT * FROM cell_log),
first AS (SELECT topic, "partition", min("offset") AS "offset" FROM logs WHERE "timestamp" >= {SEEK_T} GROUP BY ALL),
parts AS (SELECT DISTINCT topic, "partition" FROM logs)
SELECT p.topic, p."partition", f."offset",
       (SELECT min(l."timestamp") FROM logs l WHERE l.topic = p.topic AND l."partition" = p."partition" AND l."offset" = f."offset") AS "timestamp"
FROM parts p LEFT JOIN first f USING (topic, "partition")
"""

READ_FROM_TIMESTAMP = _seek_from(APP_START, SEEK_T)

REPLAY_TIME_RANGE = f"SELECT * FROM ({_seek_from(APP_START, SEEK_T)}) WHERE \"timestamp\" <= {RANGE_END}"

LOOKBACK_TWO_HOURS = f"SELECT * FROM ({_seek_from(APP_START, LOOKBACK_START)}) WHERE \"timestamp\" <= {LOOKBACK_NOW}"

LOOKBACK_FOLLOW = _seek_from(APP_START, LOOKBACK_START)

TAIL_FROM_TIMESTAMP = f"SELECT value FROM ({READ_FROM_TIMESTAMP})"

EXPORT_TIME_RANGE = f"""
SELECT 'offset = ' || "offset" || ',p = ' || "partition" || ', timestamp = ' || (epoch_us("timestamp") // 1000)
       || ' key = ' || coalesce("key", 'null') || ', value = ' || coalesce(value, 'null') || ' ' AS line
FROM ({_seek_from(APP_START, EXPORT_START)}) WHERE "timestamp" <= {EXPORT_END}
"""

READ_FROM_OFFSETS = f"""
WITH c AS (SELECT DISTINCT * FROM group_offsets
           WHERE group_id = 'starts-to-sql' AND topic = 'app_start' AND commit_time <= {SEEK_T}),
pick AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS s FROM c GROUP BY ALL)
SELECT r.* FROM ({RECORDS}) r JOIN pick p ON r.topic = 'app_start' AND r."partition" = p."partition"
WHERE p.s <> -1 AND r."offset" >= p.s
"""

REPUBLISH_TIME_RANGE = f"""
SELECT 'app_start_replay' AS topic, "partition",
       row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS "offset", "timestamp", "key", value
FROM ({REPLAY_TIME_RANGE})
"""

# ---------------------------------------------------------------- groups

GROUP_POSITIONS_AT_TIME = f"""
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time
FROM group_offsets WHERE commit_time <= {SEEK_T} GROUP BY ALL
"""

_RESUME = """
WITH logs AS (SELECT DISTINCT topic, "partition", "offset" FROM (SELECT * FROM start_log UNION ALL SELECT * FROM cell_log)),
bounds AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM logs GROUP BY ALL),
gt AS (SELECT DISTINCT group_id, topic FROM group_offsets),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS c
           FROM group_offsets GROUP BY ALL),
pos AS (
  SELECT gt.group_id, b.topic, b."partition",
         CASE WHEN l.c BETWEEN b.lo AND b.hi + 1 THEN l.c ELSE b.lo END AS start_offset,
         CASE WHEN l.c BETWEEN b.lo AND b.hi + 1 THEN 'committed' ELSE 'reset' END AS source
  FROM gt JOIN bounds b USING (topic) LEFT JOIN latest l USING (group_id, topic, "partition"))
"""

GROUP_RESUME_POSITIONS = _RESUME + "SELECT * FROM pos"

PENDING_AFTER_RESUME = _RESUME + """
SELECT p.group_id, p.topic, p."partition", p.start_offset,
       (SELECT count(*) FROM logs l WHERE l.topic = p.topic AND l."partition" = p."partition" AND l."offset" >= p.start_offset) AS pending
FROM pos p
"""

# ---------------------------------------------------------------- decoding

DECODE_EVENTS_LENIENT = f"""
SELECT topic, "partition", "offset", {', '.join(ALL_FIELDS)}
FROM ({_decoded(APP_START, 'epoch', ALL_FIELDS, False)}) WHERE reason IS NULL
"""

DECODE_EVENTS_STRICT = f"""
SELECT topic, "partition", "offset", {', '.join(ALL_FIELDS)}
FROM ({_decoded(APP_START_V2, 'iso', ALL_FIELDS, True)}) WHERE reason IS NULL
"""

TYPED_TABLE_ISO_EVENTS = f"""
SELECT topic, "partition", "offset", {', '.join(ISO_FIELDS)}
FROM ({_decoded(APP_START_V2, 'iso', ISO_FIELDS, False)}) WHERE reason IS NULL
"""

QUARANTINE_BAD_EVENTS = f"""
SELECT topic, "partition", "offset", value, reason FROM ({_decoded(APP_START, 'epoch', ALL_FIELDS, False)}) WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", value, reason FROM ({_decoded(APP_START_V2, 'iso', ALL_FIELDS, True)}) WHERE reason IS NOT NULL
"""


DECODE_ISO_APP_TIME = f"""
SELECT topic, "partition", "offset", app_time_text,
       CASE WHEN regexp_full_match(app_time_text, {_RFC}) THEN TRY_CAST(app_time_text AS TIMESTAMPTZ) END AS app_time,
       CASE WHEN app_time_text IS NULL THEN NULL
            ELSE regexp_full_match(app_time_text, {_RFC}) AND TRY_CAST(app_time_text AS TIMESTAMPTZ) IS NOT NULL END AS valid
FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(value, '$.app_time') = 'VARCHAR' THEN json_extract_string(value, '$.app_time') END AS app_time_text
  FROM (SELECT DISTINCT topic, "partition", "offset", value FROM ({APP_START_V2}))
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
"""

QUERY_TO_STREAM = f"SELECT {', '.join(ALL_FIELDS)} FROM ({DECODE_EVENTS_LENIENT})"

# ---------------------------------------------------------------- event loads

ETL_JSON_TO_JDBC = _epoch_sink(APP_START)

ETL_BACKFILL_FROM_TIMESTAMP = _epoch_sink(READ_FROM_TIMESTAMP)

BACKFILL_RANGE_TO_JDBC = _epoch_sink(REPLAY_TIME_RANGE)

RELOAD_LAST_TWO_HOURS = _epoch_sink(LOOKBACK_TWO_HOURS)

ETL_FROM_LOOKBACK_FOLLOW = _epoch_sink(LOOKBACK_FOLLOW)

ETL_DECLARED_IN_SQL = f"""
SELECT mid_id, user_id, app_time AS event_time_test FROM ({_decoded(APP_START_V2, 'iso', ISO_FIELDS, False)}) WHERE reason IS NULL
"""

_STRICT_START = """
WITH recs AS (SELECT DISTINCT * FROM start_log WHERE topic = 'app_start_v2'),
bounds AS (SELECT "partition", min("offset") AS lo, max("offset") AS hi FROM recs GROUP BY ALL),
latest AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS c
           FROM group_offsets WHERE group_id = 'starts-strict' AND topic = 'app_start_v2' GROUP BY ALL),
starts AS (SELECT b."partition", CASE WHEN l.c BETWEEN b.lo AND b.hi + 1 THEN l.c ELSE b.lo END AS s
           FROM bounds b LEFT JOIN latest l USING ("partition"))
SELECT r.* FROM recs r JOIN starts USING ("partition") WHERE r."offset" >= starts.s
"""

ETL_STRICT_TO_JDBC = f"""
SELECT mid_id, user_id, app_time AS event_time_test FROM ({_decoded(_STRICT_START, 'iso', ALL_FIELDS, True)}) WHERE reason IS NULL
"""

SQL_TWO_INSERTS_ONE_SOURCE = f"""
WITH d AS ({DECODE_EVENTS_LENIENT})
SELECT 'start_sink' AS sink, mid_id, user_id, make_timestamp(app_time * 1000) AS event_time_test,
       NULL::VARCHAR AS os, NULL::VARCHAR AS version_code FROM d
UNION ALL
SELECT 'device_sink', mid_id, NULL::INTEGER, NULL::TIMESTAMP, os, version_code FROM d
"""

# ---------------------------------------------------------------- replay requests

RESOLVE_REPLAY_BOUNDS = """
WITH r AS (
  SELECT request_id, topic, start_local, end_local, zone,
         zone IS NULL OR zone IN (SELECT name FROM pg_timezone_names()) AS zone_ok,
         coalesce(zone, 'UTC') AS z,
         end_local IS NULL OR end_local = '0' AS open_end
  FROM replay_windows),
p AS (
  SELECT *,
    CASE WHEN zone_ok AND regexp_full_match(start_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(start_local, '%Y-%m-%d %H:%M:%S') END AS s_local,
    CASE WHEN zone_ok AND NOT open_end AND regexp_full_match(end_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(end_local, '%Y-%m-%d %H:%M:%S') END AS e_local
  FROM r),
q AS (
  SELECT *, timezone(z, s_local) AS s_inst, timezone(z, e_local) AS e_inst FROM p),
v AS (
  SELECT *, s_inst IS NOT NULL AND timezone(z, s_inst) = s_local AS s_ok,
            e_inst IS NOT NULL AND timezone(z, e_inst) = e_local AS e_ok FROM q)
SELECT request_id, topic,
       CASE WHEN s_ok THEN s_inst END AS start_time,
       CASE WHEN e_ok THEN e_inst END AS end_time,
       CASE WHEN NOT zone_ok THEN 'bad zone' WHEN NOT s_ok THEN 'bad start'
            WHEN NOT open_end AND NOT e_ok THEN 'bad end'
            WHEN NOT open_end AND e_inst < s_inst THEN 'empty range' ELSE 'ok' END AS status
FROM v
"""

_REQUEST_SLOTS = f"""
WITH b AS ({RESOLVE_REPLAY_BOUNDS}),
logs AS (SELECT DISTINCT * FROM (SELECT * FROM start_log UNION ALL SELECT * FROM cell_log)),
parts AS (SELECT DISTINCT topic, "partition" FROM logs),
slots AS (SELECT b.request_id, b.topic, p."partition", b.start_time, b.end_time
          FROM b JOIN parts p USING (topic) WHERE b.status = 'ok'),
firsts AS (SELECT s.request_id, s."partition", min(l."offset") AS "offset"
           FROM slots s JOIN logs l ON l.topic = s.topic AND l."partition" = s."partition" AND l."timestamp" >= s.start_time
           GROUP BY ALL),
pos AS (SELECT s.*, f."offset",
               (SELECT min(l."timestamp") FROM logs l WHERE l.topic = s.topic AND l."partition" = s."partition" AND l."offset" = f."offset") AS "timestamp"
        FROM slots s LEFT JOIN firsts f USING (request_id, "partition"))
"""

OFFSETS_FOR_REQUESTED_WINDOWS = _REQUEST_SLOTS + 'SELECT request_id, topic, "partition", "offset", "timestamp" FROM pos'

REPLAY_REQUESTED_WINDOWS = _REQUEST_SLOTS + """
SELECT p.request_id, l.topic, l."partition", l."offset", l."timestamp", l."key", l.value
FROM pos p JOIN logs l ON l.topic = p.topic AND l."partition" = p."partition"
WHERE l."offset" >= p."offset" AND (p.end_time IS NULL OR l."timestamp" <= p.end_time)
"""

# ---------------------------------------------------------------- wide-column load

_FIELDS = """
SELECT topic, "partition", "offset", "timestamp", value,
       CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
FROM (SELECT DISTINCT * FROM cell_log WHERE topic = 'row_feed' AND length(value) > 0)
"""

SPLIT_DELIMITED = f'SELECT topic, "partition", "offset", fields FROM ({_FIELDS})'

ROW_KEYS_OF_MESSAGES = f"SELECT DISTINCT fields[1] || '_' || fields[2] AS row_key FROM ({_FIELDS}) WHERE len(fields) >= 2"

_CELLS = f"""
SELECT topic, "partition", "offset", fields[1] || '_' || fields[2] AS row_key, 'cf' AS family,
       'column' || (i - 3) AS qualifier, fields[i] AS value
FROM ({_FIELDS}), range(3, 100000) t(i) WHERE len(fields) >= 3 AND i <= len(fields)
"""

EXPLODE_CELLS = _CELLS

FIXED_TWO_CELLS = f"""
SELECT topic, "partition", "offset", fields[1] || '_' || fields[2] AS row_key, 'cf' AS family, 'column0' AS qualifier, fields[3] AS value
FROM ({_FIELDS}) WHERE len(fields) >= 4
UNION ALL
SELECT topic, "partition", "offset", fields[1] || '_' || fields[2], 'cf', 'column1', fields[4]
FROM ({_FIELDS}) WHERE len(fields) >= 4
"""

QUARANTINE_BAD_MESSAGES = f"""
SELECT topic, "partition", "offset", value, CASE WHEN len(fields) < 2 THEN 'no key' ELSE 'no cells' END AS reason
FROM ({_FIELDS}) WHERE len(fields) < 3
"""

LATEST_CELLS_FROM_FEED = f"""
SELECT row_key, family, qualifier, arg_max(value, ("offset", "partition")) AS value FROM ({_CELLS}) GROUP BY ALL
"""

_STORED = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cell_store GROUP BY ALL
"""

COMPACT_CELL_VERSIONS = _STORED


def _upsert(writes: str) -> str:
    return f"""
    WITH w AS ({writes}), s AS ({_STORED})
    SELECT row_key, family, qualifier, value FROM w
    UNION ALL
    SELECT row_key, family, qualifier, value FROM s
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.row_key = s.row_key AND w.family = s.family AND w.qualifier = s.qualifier)
    """


UPSERT_CELLS_INTO_STORE = _upsert(LATEST_CELLS_FROM_FEED)

_WINDOWED = f"""
SELECT *, k // 100 AS window_id, k % 100 AS ordinal FROM (
  SELECT *, row_number() OVER (ORDER BY "offset", "partition") - 1 AS k, count(*) OVER () AS n FROM ({_FIELDS}))
WHERE k < (n // 100) * 100
"""

COUNT_WINDOWS = f'SELECT topic, "partition", "offset", window_id, ordinal FROM ({_WINDOWED})'


def _windowed_cells(windowed: str) -> str:
    return f"""
    SELECT row_key, family, qualifier, arg_max(value, ("offset", "partition")) AS value FROM (
      SELECT "offset", "partition", fields[1] || '_' || fields[2] AS row_key, 'cf' AS family,
             'column' || (i - 3) AS qualifier, fields[i] AS value
      FROM ({windowed}), range(3, 100000) t(i) WHERE len(fields) >= 3 AND i <= len(fields))
    GROUP BY ALL"""


LOAD_WIDE_COLUMN = _upsert(_windowed_cells(_WINDOWED))

_RANGE_FIELDS = f"""
WITH recs AS (SELECT DISTINCT * FROM cell_log WHERE topic = 'row_feed'),
seek AS (SELECT "partition", min("offset") AS s FROM recs WHERE "timestamp" >= {SEEK_T} GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.value,
       CASE WHEN regexp_replace(r.value, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(r.value, ',+$', ''), ',') END AS fields
FROM recs r JOIN seek USING ("partition")
WHERE r."offset" >= seek.s AND r."timestamp" <= {RANGE_END} AND length(r.value) > 0
"""

LOAD_WIDE_COLUMN_RANGE = _upsert(_windowed_cells(f"""
SELECT *, k // 100 AS window_id FROM (
  SELECT *, row_number() OVER (ORDER BY "offset", "partition") - 1 AS k, count(*) OVER () AS n FROM ({_RANGE_FIELDS}))
WHERE k < (n // 100) * 100
"""))


# ---------------------------------------------------------------- groups and devices over time

GROUP_LAG_HISTORY = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (SELECT * FROM start_log UNION ALL SELECT * FROM cell_log)),
commits AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM group_offsets),
ended AS (
  SELECT group_id, topic, "partition", commit_time, committed_offset,
         coalesce(min("offset") FILTER ("timestamp" > commit_time), max("offset") + 1) AS end_offset
  FROM commits JOIN recs USING (topic, "partition") GROUP BY ALL)
SELECT group_id, topic, "partition", commit_time, committed_offset, end_offset,
       count(*) FILTER ("offset" >= committed_offset AND "offset" < end_offset) AS lag
FROM ended JOIN recs USING (topic, "partition") GROUP BY ALL
"""


def _both_topics(fields: str, epoch_time: str = "", iso_time: str = "") -> str:
    """Accepted records of both app-start topics with some fields, and one made of each topic's ``app_time``."""
    own = f'topic, "partition", "offset", value, {fields}'
    return f"""
    SELECT d.*, r."timestamp", r."key" FROM (
      SELECT {own}{epoch_time} FROM ({_decoded(APP_START, 'epoch', ALL_FIELDS, False)}) WHERE reason IS NULL
      UNION ALL SELECT {own}{iso_time} FROM ({_decoded(APP_START_V2, 'iso', ISO_FIELDS, False)}) WHERE reason IS NULL) d
    JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key" FROM start_log) r USING (topic, "partition", "offset")"""


_BOTH_TOPICS = _both_topics("mid_id, version_code, source")

DAILY_ACTIVE_DEVICES = f"""
WITH starts AS (SELECT DISTINCT topic, "partition", "timestamp", "key", value, mid_id, version_code, source, CAST("timestamp" AS DATE) AS day FROM ({_BOTH_TOPICS})),
items AS (SELECT day, 'all' AS breakdown, CAST(NULL AS VARCHAR) AS item, mid_id FROM starts
  UNION ALL SELECT day, 'version_code', version_code, mid_id FROM starts
  UNION ALL SELECT day, 'source', source, mid_id FROM starts)
SELECT day, breakdown, item, count(*) AS starts, count(DISTINCT mid_id) AS devices FROM items GROUP BY ALL
"""

DEVICE_RETENTION = f"""
WITH active AS (SELECT DISTINCT mid_id, CAST("timestamp" AS DATE) AS day FROM ({_BOTH_TOPICS}) WHERE mid_id IS NOT NULL),
firsts AS (SELECT mid_id, min(day) AS first_day FROM active GROUP BY mid_id)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later,
       (SELECT count(*) FROM firsts f WHERE f.first_day = x.first_day) AS cohort_size, count(*) AS devices
FROM active JOIN firsts x USING (mid_id) GROUP BY ALL
"""

DEVICE_VERSION_HISTORY = f"""
WITH recs AS (
  SELECT *, lag(version_code) OVER (PARTITION BY mid_id ORDER BY "timestamp", topic, "partition", "offset") AS before
  FROM ({_BOTH_TOPICS}) WHERE mid_id IS NOT NULL AND version_code IS NOT NULL),
changes AS (SELECT * FROM recs WHERE before IS DISTINCT FROM version_code)
SELECT mid_id, CAST(row_number() OVER w AS INTEGER) AS period, version_code, "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY mid_id ORDER BY "timestamp", topic, "partition", "offset")
"""


STREAM_RESUME_FROM_COMMITS = f"""
SELECT 'start_sink' AS sink, mid_id, user_id, event_time_test, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS committed_offset
FROM ({ETL_STRICT_TO_JDBC})
UNION ALL
SELECT 'group_offsets', NULL, NULL, NULL, "partition", max("offset") + 1 FROM start_log WHERE topic = 'app_start_v2' GROUP BY "partition"
"""

CELL_STORE_COMPACTION_WITH_LOADS = f"""
WITH loaded AS (
  SELECT row_key, family, qualifier, arg_max(value, k) AS value, max(window_id) AS version FROM (
    SELECT k, window_id, fields[1] || '_' || fields[2] AS row_key, 'cf' AS family, 'column' || (i - 3) AS qualifier, fields[i] AS value
    FROM ({_WINDOWED}), range(3, 100000) t(i) WHERE len(fields) >= 3 AND i <= len(fields))
  GROUP BY ALL),
stored AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version FROM cell_store GROUP BY ALL)
SELECT * FROM loaded UNION ALL SELECT * FROM stored ANTI JOIN loaded USING (row_key, family, qualifier)
"""


DEVICE_SESSIONS = f"""
WITH starts AS (SELECT DISTINCT topic, "partition", "timestamp", "key", value, mid_id FROM ({_BOTH_TOPICS}) WHERE mid_id IS NOT NULL),
marked AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, TRUE) AS opens FROM starts WINDOW w AS (PARTITION BY mid_id ORDER BY "timestamp")),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY mid_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT mid_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS starts FROM numbered GROUP BY mid_id, n
"""

HOURLY_STARTS_LATE_APART = f"""
WITH seen AS (
  SELECT topic, "partition", "offset", max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM start_log)),
placed AS (
  SELECT *, date_trunc('hour', "timestamp") AS hour, coalesce(newest >= date_trunc('hour', "timestamp") + INTERVAL 70 MINUTE, FALSE) AS late
  FROM ({_BOTH_TOPICS}) JOIN seen USING (topic, "partition", "offset"))
SELECT 'hourly' AS sink, topic, hour, count(*) AS starts, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS TIMESTAMPTZ) AS "timestamp"
FROM placed WHERE NOT late GROUP BY topic, hour
UNION ALL SELECT 'late', topic, hour, NULL, "partition", "offset", "timestamp" FROM placed WHERE late
"""


DELIVERY_DELAY_REPORT = f"""
WITH starts AS (
  SELECT DISTINCT topic, "partition", "timestamp", "key", value, network, CAST("timestamp" AS DATE) AS day,
         CAST(floor((CAST(epoch_us("timestamp") AS HUGEINT) - app_us) / 1000) AS HUGEINT) AS delay
  FROM ({_both_topics("network", ", CAST(app_time AS HUGEINT) * 1000 AS app_us", ", CAST(epoch_us(app_time) AS HUGEINT)")}) WHERE app_us IS NOT NULL),
ranked AS (
  SELECT *, delay NOT BETWEEN 0 AND 86400000 AS wrong,
         row_number() OVER (PARTITION BY day, network, delay NOT BETWEEN 0 AND 86400000 ORDER BY delay) AS r,
         count(*) OVER (PARTITION BY day, network, delay NOT BETWEEN 0 AND 86400000) AS n
  FROM starts)
SELECT day, network, count(*) AS starts, count(*) FILTER (wrong) AS wrong_clock,
       CAST(min(delay) FILTER (NOT wrong AND r * 100 >= n * 50) AS BIGINT) AS p50_ms,
       CAST(min(delay) FILTER (NOT wrong AND r * 100 >= n * 95) AS BIGINT) AS p95_ms,
       CAST(min(delay) FILTER (NOT wrong AND r * 100 >= n * 99) AS BIGINT) AS p99_ms
FROM ranked GROUP BY day, network
"""

_PROFILE_FIELDS = [f for f in ALL_FIELDS if f not in ("mid_id", "gmail", "app_time", "lng", "lat")]
_IN_ORDER = 'ORDER BY "timestamp", topic, "partition", "offset"'
DEVICE_PROFILES = f"""
SELECT mid_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       {", ".join(f"last({f} {_IN_ORDER}) FILTER ({f} IS NOT NULL) AS {f}" for f in _PROFILE_FIELDS)},
       {", ".join(f"last({f} {_IN_ORDER}) FILTER (lng IS NOT NULL AND lat IS NOT NULL) AS {f}" for f in ("lng", "lat"))}
FROM ({_both_topics(", ".join(["mid_id", *_PROFILE_FIELDS, "lng", "lat"]))}) WHERE mid_id IS NOT NULL GROUP BY mid_id
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH objects AS (SELECT * FROM ({RECORDS}) WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END),
fields AS (SELECT topic, "partition", "offset", "timestamp", value, unnest(list_distinct(json_keys(value))) AS field FROM objects),
typed AS (SELECT *, json_type(value, '$."' || field || '"') AS t FROM fields)
SELECT topic, field, field IN ({", ".join(f"'{f}'" for f in ALL_FIELDS)}) AS declared, count(*) AS records,
       count(*) FILTER (t = 'VARCHAR') AS strings, count(*) FILTER (t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (t = 'BOOLEAN') AS booleans, count(*) FILTER (t = 'NULL') AS nulls,
       count(*) FILTER (t = 'OBJECT') AS objects, count(*) FILTER (t = 'ARRAY') AS arrays,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM typed GROUP BY topic, field
"""

_RECOVERED = 'topic, "partition", "offset", mid_id, user_id'
RECOVER_REJECTED_EVENTS = f"""
SELECT {_RECOVERED}, CAST(make_timestamp(app_time * 1000) AS TIMESTAMPTZ) AS event_time_test, faults
FROM ({_decoded(APP_START, 'epoch', ALL_FIELDS, False)}) WHERE reason <> 'malformed'
UNION ALL
SELECT {_RECOVERED}, app_time, faults FROM ({_decoded(APP_START_V2, 'iso', ALL_FIELDS, True)}) WHERE reason <> 'malformed'
"""

CELL_CHANGE_FEED = f"""
WITH states AS (
  SELECT window_id, row_key, family, qualifier, arg_max(value, k) AS value FROM (
    SELECT k, window_id, fields[1] || '_' || fields[2] AS row_key, 'cf' AS family, 'column' || (i - 3) AS qualifier, fields[i] AS value
    FROM ({_WINDOWED}), range(3, 100000) t(i) WHERE len(fields) >= 3 AND i <= len(fields)) GROUP BY ALL
  UNION ALL SELECT -1, row_key, family, qualifier, arg_max(value, version) FROM cell_store GROUP BY ALL),
compared AS (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY window_id) AS old_value FROM states)
SELECT window_id, row_key, family, qualifier, old_value, value AS new_value FROM compared
WHERE window_id >= 0 AND old_value IS DISTINCT FROM value
"""


ORACLE_SQL: dict[str, str] = {
    "delivery_delay_report": DELIVERY_DELAY_REPORT,
    "device_profiles": DEVICE_PROFILES,
    "payload_field_profile": PAYLOAD_FIELD_PROFILE,
    "recover_rejected_events": RECOVER_REJECTED_EVENTS,
    "cell_change_feed": CELL_CHANGE_FEED,
    "device_sessions": DEVICE_SESSIONS,
    "hourly_starts_late_apart": HOURLY_STARTS_LATE_APART,
    "stream_resume_from_commits": STREAM_RESUME_FROM_COMMITS,
    "cell_store_compaction_with_loads": CELL_STORE_COMPACTION_WITH_LOADS,
    "group_lag_history": GROUP_LAG_HISTORY,
    "daily_active_devices": DAILY_ACTIVE_DEVICES,
    "device_retention": DEVICE_RETENTION,
    "device_version_history": DEVICE_VERSION_HISTORY,
    "dedupe_archive_records": DEDUPE_ARCHIVE_RECORDS,
    "scan_assigned_partitions": SCAN_ASSIGNED_PARTITIONS,
    "offsets_for_timestamp": OFFSETS_FOR_TIMESTAMP,
    "read_from_timestamp": READ_FROM_TIMESTAMP,
    "replay_time_range": REPLAY_TIME_RANGE,
    "replay_range_follow": REPLAY_TIME_RANGE,
    "lookback_two_hours": LOOKBACK_TWO_HOURS,
    "lookback_follow": LOOKBACK_FOLLOW,
    "tail_from_timestamp": TAIL_FROM_TIMESTAMP,
    "export_time_range": EXPORT_TIME_RANGE,
    "read_from_offsets": READ_FROM_OFFSETS,
    "group_positions_at_time": GROUP_POSITIONS_AT_TIME,
    "group_resume_positions": GROUP_RESUME_POSITIONS,
    "pending_after_resume": PENDING_AFTER_RESUME,
    "decode_events_lenient": DECODE_EVENTS_LENIENT,
    "decode_events_strict": DECODE_EVENTS_STRICT,
    "typed_table_iso_events": TYPED_TABLE_ISO_EVENTS,
    "quarantine_bad_events": QUARANTINE_BAD_EVENTS,
    "decode_iso_app_time": DECODE_ISO_APP_TIME,
    "query_to_stream": QUERY_TO_STREAM,
    "etl_json_to_jdbc": ETL_JSON_TO_JDBC,
    "etl_backfill_from_timestamp": ETL_BACKFILL_FROM_TIMESTAMP,
    "backfill_range_to_jdbc": BACKFILL_RANGE_TO_JDBC,
    "reload_last_two_hours": RELOAD_LAST_TWO_HOURS,
    "etl_from_lookback_follow": ETL_FROM_LOOKBACK_FOLLOW,
    "etl_declared_in_sql": ETL_DECLARED_IN_SQL,
    "etl_strict_to_jdbc": ETL_STRICT_TO_JDBC,
    "sql_two_inserts_one_source": SQL_TWO_INSERTS_ONE_SOURCE,
    "resolve_replay_bounds": RESOLVE_REPLAY_BOUNDS,
    "offsets_for_requested_windows": OFFSETS_FOR_REQUESTED_WINDOWS,
    "replay_requested_windows": REPLAY_REQUESTED_WINDOWS,
    "split_delimited": SPLIT_DELIMITED,
    "row_keys_of_messages": ROW_KEYS_OF_MESSAGES,
    "explode_cells": EXPLODE_CELLS,
    "fixed_two_cells": FIXED_TWO_CELLS,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "latest_cells_from_feed": LATEST_CELLS_FROM_FEED,
    "compact_cell_versions": COMPACT_CELL_VERSIONS,
    "upsert_cells_into_store": UPSERT_CELLS_INTO_STORE,
    "count_windows": COUNT_WINDOWS,
    "load_wide_column": LOAD_WIDE_COLUMN,
    "load_wide_column_range": LOAD_WIDE_COLUMN_RANGE,
}
