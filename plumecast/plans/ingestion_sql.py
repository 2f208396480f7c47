"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.ingestion`."""

from plumecast.plans.common_sql import (
    HOURLY,
    expand_template,
    hours_between,
    sorted_list,
)
from plumecast.settings import CHANNEL_LABELS, CHANNELS, VALID_RANGES

_CHANNEL_NAMES = expand_template("'@'", CHANNEL_LABELS.values())
_EXPECTED_NAMES = f"'Date', 'Time', {_CHANNEL_NAMES}"
_NUMBERS = ", ".join(
    f"max(nullif(number, -200)) FILTER (name = '{label}') AS {channel}"
    for channel, label in CHANNEL_LABELS.items()
)
_IS_INVALID_VALUE = " OR ".join(
    f"(name = '{CHANNEL_LABELS[channel]}' AND (is_text OR nullif(number, -200) NOT BETWEEN {low} AND {high}))"
    for channel, (low, high) in VALID_RANGES.items()
)

_PARSED = rf"""
split AS (SELECT file_id, string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts
          FROM raw_files),
lines AS (SELECT file_id, line_no, list_transform(string_split(line, ';'), lambda f: trim(f, ' ')) AS fields
          FROM (SELECT file_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM split)),
header AS (SELECT file_id, name, min(i) AS i
           FROM (SELECT file_id, generate_subscripts(fields, 1) AS i, unnest(fields) AS name FROM lines
                 WHERE line_no = 1)
           WHERE name <> '' GROUP BY ALL),
body AS (SELECT * FROM lines WHERE line_no > 1 AND array_to_string(fields, '') <> ''),
cells AS (SELECT file_id, line_no, rtrim(array_to_string(fields, ';'), ';') AS line, name,
                 coalesce(fields[i], '') AS cell,
                 CASE WHEN regexp_full_match(cell, '-?\d+(,\d+)?') THEN replace(cell, ',', '.')::DOUBLE END AS number,
                 name IN ({_CHANNEL_NAMES}) AND cell <> '' AND number IS NULL AS is_text
          FROM body JOIN header USING (file_id)),
stamped AS (SELECT file_id, line_no, line, {_NUMBERS}, count(*) FILTER ({_IS_INVALID_VALUE}) AS impossible,
                   {sorted_list("name", "is_text")} AS text_names,
                   max(cell) FILTER (name = 'Date') || ' ' || max(cell) FILTER (name = 'Time') AS stamp
            FROM cells GROUP BY file_id, line_no, line),
typed AS (SELECT *, CASE WHEN regexp_full_match(stamp, '\d\d/\d\d/\d{{4}} ([01]\d|2[0-3])\.[0-5]\d\.[0-5]\d')
                         THEN try_strptime(stamp, '%d/%m/%Y %H.%M.%S') END AS ts FROM stamped)
"""

INGEST_RAW_FILES = f"""
WITH {_PARSED}
SELECT file_id, line_no, station_id, ts, {expand_template("@", CHANNELS)}
FROM typed JOIN raw_files USING (file_id)
WHERE ts IS NOT NULL AND len(text_names) = 0 AND file_id IN (
    SELECT file_id FROM cells WHERE cell <> '' AND name IN ({_EXPECTED_NAMES})
    GROUP BY file_id HAVING count(DISTINCT name) = 15)
"""

MERGE_DELIVERIES = f"""
WITH history AS {HOURLY},
changes AS (
    SELECT * FROM (SELECT i.* REPLACE (date_trunc('hour', ts) AS ts), f.received_at
                   FROM ({INGEST_RAW_FILES}) i JOIN raw_files f USING (file_id))
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)
SELECT station_id, ts,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    file_id, {expand_template("CASE WHEN file_id IS NULL THEN h.@ ELSE c.@ END AS @", CHANNELS)}
FROM history h FULL JOIN changes c USING (station_id, ts)
"""

GATE_PRODUCTION_BATCHES = f"""
WITH {_PARSED},
names AS (SELECT file_id, 15 - count(*) FILTER (name IN ({_EXPECTED_NAMES}))
                     + count(*) FILTER (name NOT IN ({_EXPECTED_NAMES})) AS wrong_names,
                 count(*) FILTER (name = 'C6H6(GT)') > 0 AS has_target
          FROM raw_files LEFT JOIN header USING (file_id) GROUP BY file_id),
figures AS (
    SELECT file_id, has_target, [
        wrong_names + coalesce(len(list_distinct(flatten(list(text_names)))), 0),
        count(ts),
        count(ts) - count(DISTINCT ts),
        coalesce({hours_between("min(ts)", "max(ts)")} + 1 - count(ts), 0),
        coalesce(sum(impossible), 0),
        count(ts) FILTER (c6h6_gt IS NULL AND NOT list_contains(text_names, 'C6H6(GT)')) / greatest(count(ts), 1),
        (count(ts) - count(DISTINCT line)) / greatest(count(ts), 1)] AS by_rule
    FROM names LEFT JOIN (SELECT * FROM typed WHERE ts IS NOT NULL) USING (file_id)
    GROUP BY file_id, has_target, wrong_names),
verdicts AS (
    SELECT file_id, 'R0' || i AS rule_code, NOT (i = 4 OR (i = 6 AND has_target)) AS hard, by_rule[i] AS measured,
        CASE i WHEN 2 THEN measured >= 500 WHEN 6 THEN measured <= 0.10 WHEN 7 THEN measured <= 0.01
               ELSE measured = 0 END AS passed
    FROM figures, range(1, 8) t(i))
SELECT *, bool_or(hard AND NOT passed) OVER (PARTITION BY file_id) AS blocked FROM verdicts
"""

FILE_SCHEMA_CHECK = f"""
WITH {_PARSED},
named AS (SELECT file_id, name, name IN ({_EXPECTED_NAMES}) AS expected, count(*) FILTER (cell <> '') = 0 AS is_empty,
                 count(*) FILTER (is_text) > 0 AS has_text
          FROM header LEFT JOIN cells USING (file_id, name) GROUP BY file_id, name)
SELECT file_id, (SELECT count(*) FROM body b WHERE b.file_id = f.file_id) AS n_rows,
    list_sort(list_filter([{_EXPECTED_NAMES}], lambda n: NOT list_contains(present, n))) AS missing_columns,
    extra_columns, empty_columns, text_columns,
    CASE WHEN usable < 15 THEN 'error' WHEN len(extra_columns) + len(text_columns) > 0 THEN 'warning'
         ELSE 'ok' END AS status
FROM (SELECT file_id, {sorted_list("name", "expected")} AS present,
             {sorted_list("name", "NOT expected AND NOT is_empty")} AS extra_columns,
             {sorted_list("name", "is_empty")} AS empty_columns, {sorted_list("name", "has_text")} AS text_columns,
             count(*) FILTER (expected AND NOT is_empty) AS usable
      FROM raw_files LEFT JOIN named USING (file_id) GROUP BY file_id) f
"""

MISSING_CODE_REPORT = f"""
WITH {_PARSED},
sizes AS (SELECT file_id, count(line_no) AS n_rows FROM raw_files LEFT JOIN body USING (file_id) GROUP BY file_id),
channels AS (SELECT *, unnest([{expand_template("'@'", CHANNELS)}]) AS channel, unnest([{_CHANNEL_NAMES}]) AS name FROM sizes)
SELECT file_id, n_rows, channel, count(*) FILTER (number = -200) AS n_coded,
    100 * n_coded / nullif(n_rows, 0) AS coded_pct
FROM channels LEFT JOIN cells USING (file_id, name) GROUP BY file_id, n_rows, channel
"""

FILE_FINGERPRINTS = """
SELECT *, file_id <> first_file_id AS is_resend
FROM (SELECT file_id, station_id, md5(content) AS data_version, strlen(content) AS n_bytes,
             first(file_id) OVER (PARTITION BY station_id, content ORDER BY received_at, file_id) AS first_file_id
      FROM raw_files)
"""
