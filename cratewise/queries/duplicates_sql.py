"""DuckDB SQL equivalents of the ``duplicates`` queries."""

from cratewise.queries.fragments_sql import IS_HASHED, fold_ascii, join_path, total

_FOLDER_PATH = f"CASE WHEN parent_path = '.' THEN root_path ELSE {join_path('root_path', 'parent_path')} END"

_DUPLICATES_WITH_FOLDER = f"""
SELECT e.id AS entry_id, library_id, e.name AS filename, {_FOLDER_PATH} AS folder_path, full_path, size_bytes,
       hash_value, copies, copies_in_library
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY size_bytes, hash_value) AS copies,
           count(*) OVER (PARTITION BY size_bytes, hash_value, library_id) AS copies_in_library
    FROM file_entries WHERE {IS_HASHED}
) e JOIN libraries l ON l.id = e.library_id
WHERE copies > 1
"""

_SCORED = rf"""
SELECT *,
       coalesce((
           SELECT arg_min(pref_rank, rule_no) FROM folder_preferences p
           WHERE d.folder_path = p.folder
              OR starts_with({fold_ascii("d.folder_path")}, {fold_ascii("p.subtree")} || '\')
       ), 99)::INT AS pref_rank,
       (len(string_split(folder_path, '\')) - 1)::INT AS depth,
       length(folder_path)::INT AS path_len
FROM ({_DUPLICATES_WITH_FOLDER}) d
"""

_KEEPER_ORDER = "pref_rank, depth, path_len, folder_path, filename"

DUP_CHECK = f"SELECT filename, folder_path, size_bytes, hash_value FROM ({_DUPLICATES_WITH_FOLDER})"

DUPLICATE_FILES = f"""
SELECT id AS entry_id, library_id, full_path, size_bytes, hash_value,
       count(*) OVER (PARTITION BY size_bytes, hash_value) AS copies
FROM file_entries WHERE {IS_HASHED} QUALIFY copies > 1
"""

DUP_RANKED_BY_NAME = f"""
SELECT filename, folder_path, size_bytes, hash_value, pref_rank, depth, path_len,
       row_number() OVER (PARTITION BY hash_value ORDER BY {_KEEPER_ORDER}, size_bytes)::INT AS rn
FROM ({_SCORED})
"""

DUP_RANKED = f"""
SELECT entry_id, library_id, filename, folder_path, full_path, size_bytes, hash_value, pref_rank, depth, path_len,
       row_number() OVER (PARTITION BY hash_value ORDER BY {_KEEPER_ORDER}, entry_id)::INT AS rn
FROM ({_SCORED})
"""

TOP_DUPLICATE_GROUPS = f"""
SELECT hash_value, count(*) AS dup_count FROM ({DUP_CHECK}) GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

DUPLICATE_GROUPS = f"""
SELECT size_bytes, hash_value, count(*) AS copies, count(DISTINCT full_path) AS path_count,
       count(DISTINCT library_id) AS library_count, size_bytes * (count(*) - 1) AS redundant_bytes
FROM file_entries WHERE {IS_HASHED}
GROUP BY size_bytes, hash_value HAVING copies > 1
"""

DUPLICATE_KEYS = f"SELECT size_bytes, hash_value, copies FROM ({DUPLICATE_GROUPS})"

DUPLICATE_SAVINGS = f"""
SELECT *, redundant_files / nullif(file_count, 0) AS file_ratio, redundant_bytes / nullif(total_bytes, 0) AS byte_ratio
FROM (
    SELECT count(*) AS file_count, {total("size_bytes")} AS total_bytes,
           count(*) FILTER (copy_no > 1) AS redundant_files,
           {total("CASE WHEN copy_no > 1 THEN size_bytes END")} AS redundant_bytes
    FROM (
        SELECT size_bytes, row_number() OVER (PARTITION BY size_bytes, hash_value) AS copy_no
        FROM file_entries WHERE {IS_HASHED}
    )
)
"""

WITHIN_LIBRARY_DUPLICATES = f"""
SELECT entry_id, library_id, folder_path, size_bytes, hash_value,
       row_number() OVER (PARTITION BY library_id, hash_value ORDER BY {_KEEPER_ORDER}, entry_id)::INT AS rn,
       count(*) OVER (PARTITION BY library_id, hash_value) AS group_size
FROM ({_SCORED}) WHERE copies_in_library > 1
"""

CROSS_LIBRARY_DUPLICATES = f"""
SELECT entry_id, library_id, full_path, size_bytes, hash_value, rn,
       count(DISTINCT library_id) OVER (PARTITION BY hash_value) AS library_count,
       first_value(entry_id) OVER by_rank AS keeper_entry_id,
       first_value(library_id) OVER by_rank AS keeper_library_id
FROM ({DUP_RANKED})
WINDOW by_rank AS (PARTITION BY hash_value ORDER BY rn)
QUALIFY library_count > 1
"""

DUPLICATE_ARCHIVES = f"""
SELECT id AS entry_id, library_id, full_path, size_bytes, hash_value,
       count(*) OVER same AS copies, count(DISTINCT full_path) OVER same AS place_count
FROM file_entries WHERE {IS_HASHED} AND is_archive = 1
WINDOW same AS (PARTITION BY size_bytes, hash_value)
QUALIFY copies > 1
"""

CANDIDATE_DUPLICATES = """
SELECT id AS entry_id, size_bytes, ext, count(*) OVER (PARTITION BY size_bytes, ext) AS candidates,
       (coalesce(hash_value, '') = '')::INT AS needs_hash
FROM file_entries WHERE is_dir = 0 AND size_bytes IS NOT NULL
QUALIFY candidates > 1
"""

RELINK_ENTRIES = f"""
SELECT r.folder_path, r.filename, r.size_bytes, r.hash_value, r.line_count, e.id AS entry_id, e.library_id, e.full_path,
       count(e.id) OVER (PARTITION BY r.folder_path, r.filename, r.size_bytes, r.hash_value) AS match_count
FROM (SELECT *, count(*) AS line_count FROM ({DUP_CHECK}) GROUP BY ALL) r
LEFT JOIN file_entries e
  ON e.full_path = {join_path("r.folder_path", "r.filename")}
 AND e.size_bytes = r.size_bytes AND e.hash_value = r.hash_value
"""

INDEXED_KNOWN_COPIES = f"""
SELECT s.*, count(*) AS copies, min(id) AS first_entry_id
FROM (SELECT DISTINCT library_id, full_path, size_bytes, hash_value FROM scan_sightings) s
JOIN (FROM file_entries WHERE {IS_HASHED}) USING (size_bytes, hash_value)
GROUP BY ALL
"""
