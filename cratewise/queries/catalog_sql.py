"""DuckDB SQL equivalents of the ``catalog`` queries."""

from cratewise.queries.fragments_sql import extension, member_name

_ROW_COUNTS = """
SELECT library_id, count(*) FILTER (kind = 'entry') AS entry_count, count(*) FILTER (kind = 'member') AS member_count
FROM (
    SELECT id AS library_id, 'library' AS kind FROM libraries
    UNION ALL SELECT library_id, 'entry' FROM file_entries
    UNION ALL SELECT library_id, 'member' FROM archive_members
) GROUP BY library_id
"""

CATALOG_OVERVIEW = f"""
SELECT library_id, name, root_path, note, created_at::TIMESTAMP AS created_at, entry_count, member_count
FROM ({_ROW_COUNTS}) LEFT JOIN libraries ON id = library_id
"""

DROP_REPEATED_LIBRARIES = f"""
SELECT library_id, root_path, kept_library_id, (id <> kept_library_id)::INT AS dropped,
       dropped * entry_count AS entries_removed, dropped * member_count AS members_removed,
       entry_count - entries_removed AS entries_left, member_count - members_removed AS members_left
FROM (SELECT *, min(id) OVER (PARTITION BY root_path) AS kept_library_id FROM libraries)
JOIN ({_ROW_COUNTS}) ON id = library_id
"""

INTEGRITY_VIOLATIONS = """
SELECT 'file_entries' AS table_name, id AS row_id, 'unknown_library' AS violation, library_id
FROM file_entries WHERE library_id NOT IN (SELECT id FROM libraries)
UNION ALL
SELECT 'file_entries', id, 'repeated_path', library_id
FROM file_entries QUALIFY id > min(id) OVER (PARTITION BY library_id, full_path)
UNION ALL
SELECT 'archive_members', id, 'unknown_library', library_id
FROM archive_members WHERE library_id NOT IN (SELECT id FROM libraries)
UNION ALL
SELECT 'archive_members', id, 'unknown_entry', library_id
FROM archive_members WHERE archive_entry_id IS NOT NULL AND archive_entry_id NOT IN (SELECT id FROM file_entries)
UNION ALL
SELECT 'archive_members', id, 'unknown_archive', library_id
FROM archive_members m ANTI JOIN file_entries e ON e.library_id = m.library_id AND e.full_path = m.archive_full_path
"""

LINK_MEMBERS = """
SELECT m.id, m.library_id, archive_full_path, min(e.id) AS archive_entry_id,
       CASE WHEN min(e.id) IS NULL THEN 'unmatched' WHEN m.archive_entry_id IS NULL THEN 'filled'
            WHEN m.archive_entry_id = min(e.id) THEN 'confirmed' ELSE 'corrected' END AS link_state
FROM archive_members m
LEFT JOIN (FROM file_entries WHERE is_dir = 0) e ON e.library_id = m.library_id AND e.full_path = m.archive_full_path
GROUP BY m.id, m.library_id, archive_full_path, m.archive_entry_id
"""

LISTING_MEMBERS = rf"""
WITH split AS (
    SELECT listing_id, archive_full_path, regexp_split_to_array(listing, '\r?\n') AS parts
    FROM archive_listings WHERE exit_code = 0
), numbered AS (
    SELECT listing_id, archive_full_path, trim(unnest(parts), ' ' || chr(9)) AS line,
           generate_subscripts(parts, 1) AS line_no
    FROM split
), body AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY listing_id ORDER BY line_no) AS record_no,
           if(contains(line, '='), trim(split_part(line, '=', 1), ' ' || chr(9)), NULL) AS field,
           trim(line[instr(line, '=') + 1:], ' ' || chr(9)) AS content
    FROM numbered
    QUALIFY line_no > coalesce(min(line_no) FILTER (line = '----------') OVER (PARTITION BY listing_id), 0)
), records AS (
    SELECT listing_id, archive_full_path, record_no,
           arg_max(content, line_no) FILTER (field = 'Path') AS member_path,
           arg_max(content, line_no) FILTER (field = 'Size') AS size_text,
           coalesce(starts_with(arg_max(content, line_no) FILTER (field = 'Attributes'), 'D'), false)::INT AS is_dir,
           coalesce(arg_max(content, line_no) FILTER (field = 'Encrypted') = '+', false)::INT AS is_encrypted,
           nullif(arg_max(content, line_no) FILTER (field = 'Method'), '') AS method
    FROM body GROUP BY listing_id, archive_full_path, record_no
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY record_no)::INT AS member_no, archive_full_path,
       member_path, if(is_dir = 0, '.' || {extension(member_name("member_path"))}, NULL) AS member_ext,
       coalesce(if(regexp_full_match(size_text, '[+-]?[0-9]+'), try_cast(size_text AS BIGINT), NULL), 0) AS member_size,
       is_dir, is_encrypted, method
FROM records WHERE member_path IS NOT NULL
"""

LISTING_MERGE = f"""
WITH chosen AS (
    SELECT listing_id, library_id, archive_full_path FROM archive_listings WHERE exit_code = 0 AND listing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY library_id, archive_full_path ORDER BY listed_at DESC, listing_id DESC) = 1
)
SELECT id AS old_id, NULL::BIGINT AS listing_id, library_id, archive_full_path, member_path, member_size
FROM archive_members ANTI JOIN chosen USING (library_id, archive_full_path)
UNION ALL
SELECT NULL, listing_id, library_id, archive_full_path, member_path, member_size
FROM ({LISTING_MEMBERS}) JOIN chosen USING (listing_id, archive_full_path) WHERE is_dir = 0
"""

# One row per record in the pending CSV imports, with a map from header name to value (NULL if empty).
CSV_RECORDS = r"""
WITH files AS (
    SELECT import_id, 'entries' AS file_kind, entries_csv AS body FROM csv_imports
    UNION ALL SELECT import_id, 'members', members_csv FROM csv_imports
), split AS (
    SELECT import_id, file_kind,
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS parts
    FROM files
), numbered AS (
    SELECT import_id, file_kind, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS record_no FROM split
), parsed AS (
    SELECT import_id, file_kind, record_no,
           [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)] AS cells
    FROM numbered
)
SELECT import_id, file_kind, r.record_no,
       map(h.cells, [nullif(cell, '') FOR cell IN list_resize(r.cells, len(h.cells))]) AS field
FROM parsed r JOIN parsed h USING (import_id, file_kind) WHERE h.record_no = 0 AND r.record_no > 0
"""

IMPORT_BAD_RECORDS = rf"""
WITH rules(file_kind, column_name, must_be) AS (
    VALUES ('entries', 'full_path', 'given'), ('entries', 'parent_path', 'given'), ('entries', 'name', 'given'),
           ('entries', 'is_dir', 'int'), ('entries', 'is_archive', 'int'), ('entries', 'size_bytes', 'bigint'),
           ('entries', 'mtime', 'decimal'), ('members', 'archive_full_path', 'given'),
           ('members', 'member_path', 'given'), ('members', 'member_size', 'bigint'),
           ('members', 'member_mtime', 'decimal')
)
SELECT import_id, file_kind, record_no, column_name, if(raw_value IS NULL, 'missing', 'malformed') AS problem, raw_value
FROM (SELECT *, field[column_name] AS raw_value FROM ({CSV_RECORDS}) JOIN rules USING (file_kind))
WHERE CASE
    WHEN raw_value IS NULL OR must_be = 'given' THEN raw_value IS NULL AND must_be = 'given'
    WHEN must_be = 'decimal' THEN NOT regexp_full_match(raw_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    WHEN NOT regexp_full_match(raw_value, '[+-]?[0-9]+') THEN true
    WHEN must_be = 'int' THEN try_cast(raw_value AS INT) IS NULL
    ELSE try_cast(raw_value AS BIGINT) IS NULL
END
"""
