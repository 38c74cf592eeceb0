"""DuckDB SQL that computes the final results of the ``streams`` queries."""

from cratewise.queries.catalog_sql import CSV_RECORDS, IMPORT_BAD_RECORDS
from cratewise.queries.fragments_sql import total

# Omit library_id because it depends on the order in which requests arrive.
STREAM_CSV_IMPORTS = f"""
SELECT import_id, if(is_sound, 'loaded', 'failed') AS status,
       count(*) FILTER (is_sound AND file_kind = 'entries') AS entry_count,
       count(*) FILTER (is_sound AND file_kind = 'members') AS member_count,
       {total("if(is_sound AND file_kind = 'entries', try_cast(field['size_bytes'] AS BIGINT), 0)")} AS total_bytes
FROM (SELECT import_id, import_id NOT IN (SELECT import_id FROM ({IMPORT_BAD_RECORDS})) AS is_sound FROM csv_imports)
LEFT JOIN ({CSV_RECORDS}) USING (import_id)
GROUP BY import_id, is_sound
"""

_SIGHTING_ORDER = "ORDER BY scan_no, seen_at, sighting_id"

STREAM_FILE_STATE = f"""
SELECT library_id, full_path, max(scan_no) AS last_scan, last(seen_at {_SIGHTING_ORDER})::TIMESTAMP AS last_seen_at,
       last(size_bytes {_SIGHTING_ORDER}) AS size_bytes, last(mtime {_SIGHTING_ORDER}) AS mtime,
       last(hash_value {_SIGHTING_ORDER}) FILTER (hash_value <> '') AS last_hash,
       max(scan_no) FILTER (hash_value <> '') AS last_hash_scan
FROM scan_sightings WHERE error_msg IS NULL GROUP BY library_id, full_path
"""

STREAM_SCAN_PROGRESS = f"""
SELECT library_id, scan_no, time_bucket(INTERVAL 10 MINUTES, seen_at::TIMESTAMP) AS window_start,
       count(*) FILTER (error_msg IS NULL) AS file_count, count(error_msg) AS error_count,
       {total("if(error_msg IS NULL, size_bytes, 0)")} AS total_bytes
FROM (SELECT DISTINCT * FROM scan_sightings) GROUP BY ALL
"""

STREAM_NEW_DUPLICATES = """
SELECT s.library_id, s.full_path, size_bytes, hash_value, min(seen_at)::TIMESTAMP AS first_seen_at,
       count(DISTINCT e.id) AS known_copies, min(e.id) AS first_entry_id
FROM (
    FROM scan_sightings ANTI JOIN file_entries USING (library_id, full_path)
    WHERE error_msg IS NULL AND size_bytes > 0 AND hash_value <> ''
) s JOIN file_entries e USING (size_bytes, hash_value)
WHERE e.is_dir = 0 GROUP BY ALL
"""

STREAM_FREED_SPACE = f"""
SELECT library_id, deleted_on, count(*) AS files_deleted, {total("size_bytes")} AS bytes_freed
FROM (SELECT entry_id AS id, min(ts)::DATE AS deleted_on FROM deletion_log WHERE error_msg IS NULL GROUP BY entry_id)
JOIN file_entries USING (id) GROUP BY ALL
"""

STREAM_APPROVAL_FOLLOW_UP = """
SELECT action_id, a.entry_id, a.acted_at::TIMESTAMP AS acted_at, count(DISTINCT event_id) AS attempts,
       (min(ts) FILTER (error_msg IS NULL))::TIMESTAMP AS deleted_at,
       CASE WHEN deleted_at IS NOT NULL THEN 'deleted' WHEN attempts > 0 THEN 'failed' ELSE 'not_attempted' END
       AS outcome
FROM review_actions a
LEFT JOIN deletion_log g ON g.entry_id = a.entry_id AND ts BETWEEN a.acted_at AND a.acted_at + INTERVAL 168 HOURS
WHERE verdict = 'approve' GROUP BY action_id, a.entry_id, a.acted_at
"""
