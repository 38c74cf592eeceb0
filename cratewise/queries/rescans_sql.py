"""DuckDB SQL equivalents of the ``rescans`` queries."""

from cratewise.queries.fragments_sql import IS_HASHED, fold_ascii

_CHANGES = """
WITH seen AS (
    SELECT * FROM (FROM scan_sightings QUALIFY scan_no = max(scan_no) OVER (PARTITION BY library_id))
    QUALIFY row_number() OVER (PARTITION BY library_id, full_path ORDER BY seen_at DESC, sighting_id DESC) = 1
), known AS (
    SELECT * FROM file_entries WHERE is_dir = 0 AND library_id IN (SELECT library_id FROM scan_sightings)
    QUALIFY id = max(id) OVER (PARTITION BY library_id, full_path)
)
SELECT library_id, full_path,
       CASE WHEN sighting_id IS NULL THEN 'removed' WHEN error_msg IS NOT NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'new' WHEN s.size_bytes = k.size_bytes AND s.mtime = k.mtime THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       id AS entry_id, k.size_bytes AS old_size, s.size_bytes AS new_size, k.mtime AS old_mtime, s.mtime AS new_mtime,
       k.hash_value AS old_hash, s.hash_value AS new_hash, s.hash_algo AS new_algo
FROM known k FULL JOIN seen s USING (library_id, full_path)
"""

RESCAN_CHANGES = f"SELECT library_id, full_path, change_type, entry_id, old_size, new_size FROM ({_CHANGES})"

RECONCILED_RESCAN = RESCAN_CHANGES

RESCAN_MERGE = f"""
WITH changes AS ({_CHANGES}), labelled AS (
    SELECT *, if(is_dir = 0, coalesce(change_type, ''), '') AS change
    FROM file_entries LEFT JOIN changes USING (library_id, full_path)
)
SELECT id AS old_id, library_id, full_path, size_bytes, mtime, hash_algo, hash_value, 'kept' AS merge_action
FROM labelled WHERE change NOT IN ('removed', 'changed')
UNION ALL
SELECT id, library_id, full_path, new_size, new_mtime, new_algo, new_hash, 'updated'
FROM labelled WHERE change = 'changed'
UNION ALL
SELECT NULL, library_id, full_path, new_size, new_mtime, new_algo, new_hash, 'inserted'
FROM changes WHERE change_type = 'new'
"""

MOVED_FILES = f"""
WITH changes AS ({_CHANGES}), gone AS (
    FROM changes WHERE change_type = 'removed' QUALIFY count(*) OVER (PARTITION BY library_id, old_size, old_mtime) = 1
), fresh AS (
    FROM changes WHERE change_type = 'new' QUALIFY count(*) OVER (PARTITION BY library_id, new_size, new_mtime) = 1
)
SELECT g.entry_id, g.library_id, g.full_path AS old_path, f.full_path AS new_path, g.old_size AS size_bytes,
       (nullif({fold_ascii("g.old_hash")}, '') = nullif({fold_ascii("f.new_hash")}, ''))::INT AS hash_agrees
FROM gone g JOIN fresh f ON f.library_id = g.library_id AND f.new_size = g.old_size AND f.new_mtime = g.old_mtime
WHERE g.old_size > 0
"""

FILE_HISTORY = """
WITH seen AS (
    FROM scan_sightings WHERE error_msg IS NULL
    QUALIFY row_number() OVER (PARTITION BY library_id, full_path, scan_no ORDER BY seen_at DESC, sighting_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY library_id, full_path ORDER BY scan_no)
            - row_number() OVER (PARTITION BY library_id, full_path, size_bytes, mtime ORDER BY scan_no) AS run
    FROM seen
), versions AS (
    SELECT library_id, full_path, size_bytes, mtime, run, min(scan_no) AS first_scan, max(scan_no) AS last_scan,
           arg_min(seen_at, scan_no)::TIMESTAMP AS valid_from
    FROM runs GROUP BY ALL
)
SELECT library_id, full_path, (row_number() OVER in_order)::INT AS version_no, size_bytes, mtime, first_scan, last_scan,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY library_id, full_path ORDER BY first_scan)
"""

SILENT_CORRUPTION = f"""
WITH files AS (
    SELECT *, {fold_ascii("hash_value")} AS digest FROM file_entries WHERE {IS_HASHED}
), checks AS (
    FROM scan_sightings WHERE error_msg IS NULL AND hash_value <> ''
    QUALIFY row_number() OVER (
        PARTITION BY library_id, full_path ORDER BY scan_no DESC, seen_at DESC, sighting_id DESC
    ) = 1
)
SELECT id AS entry_id, library_id, full_path, f.hash_value AS old_hash, c.hash_value AS new_hash, scan_no,
       (SELECT count(DISTINCT o.full_path) FROM files o
        WHERE o.size_bytes = f.size_bytes AND o.digest = f.digest AND o.full_path <> f.full_path) AS other_copies
FROM files f JOIN checks c USING (library_id, full_path, size_bytes, mtime)
WHERE {fold_ascii("c.hash_algo")} = {fold_ascii("f.hash_algo")} AND {fold_ascii("c.hash_value")} <> digest
"""
