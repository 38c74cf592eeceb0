"""DuckDB SQL equivalents of the ``reports`` queries."""

from cratewise.queries.fragments_sql import extension, fold_ascii, member_name, total

_MEASURES = f"count(*) AS file_count, {total('size_bytes')} AS total_bytes"

STORAGE_STATS = f"""
WITH files AS (FROM file_entries WHERE is_dir = 0)
SELECT 'extension' AS grain, ext, NULL::BIGINT AS library_id, NULL::VARCHAR AS parent_path, {_MEASURES}
FROM files GROUP BY ext
UNION ALL SELECT 'folder', NULL, library_id, parent_path, {_MEASURES} FROM files GROUP BY library_id, parent_path
UNION ALL SELECT 'device', NULL, library_id, NULL, {_MEASURES} FROM files GROUP BY library_id
UNION ALL SELECT 'total', NULL, NULL, NULL, {_MEASURES} FROM files
"""

COLLECTION_SUMMARY = f"""
SELECT library_id, ext, placement, {_MEASURES}, max(size_bytes) AS largest_bytes
FROM (
    SELECT library_id, ext, 'loose' AS placement, size_bytes FROM file_entries WHERE is_dir = 0
    UNION ALL
    SELECT library_id, {extension(member_name("member_path"))}, 'archived', member_size
    FROM archive_members WHERE member_path <> archive_full_path
) WHERE ext IN ('mp3', 'wav', 'flac', 'ogg', 'm4a', 'aiff') GROUP BY ALL
"""

# Explode each file into one row per ancestor folder.
FILES_UNDER_FOLDERS = r"""
SELECT *, unnest(list_distinct(
    ['.', parent_path] || [parent_path[:i - 1] FOR i IN range(2, length(parent_path) + 1) IF parent_path[i] = '\']
)) AS folder
FROM file_entries WHERE is_dir = 0
"""

FOLDER_SIZES = rf"""
SELECT library_id, folder, if(folder = '.', 0, len(string_split(folder, '\')))::INT AS depth,
       count(*) FILTER (parent_path = folder) AS direct_files, count(*) AS total_files,
       {total("size_bytes")} AS total_bytes
FROM ({FILES_UNDER_FOLDERS}) GROUP BY library_id, folder
"""

HASH_COVERAGE = f"""
SELECT library_id, hash_state, {_MEASURES}, count(*) / sum(count(*)) OVER (PARTITION BY library_id) AS file_share
FROM (
    SELECT *, CASE
        WHEN coalesce(hash_value, '') = '' THEN 'missing'
        WHEN regexp_full_match(hash_value, '[0-9a-f]+')
         AND length(hash_value) = CASE hash_algo WHEN 'md5' THEN 32 WHEN 'sha1' THEN 40 WHEN 'sha256' THEN 64 END
        THEN hash_algo ELSE 'irregular' END AS hash_state
    FROM file_entries WHERE is_dir = 0
) GROUP BY library_id, hash_state
"""

LARGEST_FILES = """
SELECT library_id, row_number() OVER (PARTITION BY library_id ORDER BY size_bytes DESC, id)::INT AS size_rank,
       id AS entry_id, full_path, size_bytes,
       if(hash_value <> '', count(*) OVER (PARTITION BY size_bytes, hash_value), NULL) AS copies
FROM file_entries WHERE is_dir = 0 AND size_bytes IS NOT NULL
QUALIFY size_rank <= 20
"""

COMPRESSION_PROFILE = f"""
SELECT archive_path, archive_size_bytes, archive_mtime_iso, count(*) FILTER (is_dir = 0) AS member_count,
       {total("if(is_dir = 0, entry_size_bytes, 0)")} AS unpacked_bytes,
       count(*) FILTER (is_dir = 0 AND is_encrypted = 1) AS encrypted_members,
       (member_count > 0 AND member_count = count(*) FILTER (is_dir = 0 AND method = 'Store'))::INT AS all_stored,
       archive_size_bytes / nullif(unpacked_bytes, 0) AS packed_ratio
FROM flat_index_rows WHERE entry_path_in_archive IS NOT NULL
GROUP BY archive_path, archive_size_bytes, archive_mtime_iso
"""

GROWTH_FORECAST = f"""
WITH months AS (
    SELECT id AS library_id, date_trunc('month', created_at::TIMESTAMP) AS catalogued, unnest(range(1, 37)) AS month_no
    FROM libraries
), sizes AS (
    SELECT library_id, month_no,
           {total("if(mtime < epoch(catalogued - to_months((36 - month_no)::INT)), size_bytes, 0)")} AS size
    FROM months JOIN file_entries USING (library_id)
    WHERE is_dir = 0 AND size_bytes IS NOT NULL AND mtime IS NOT NULL
    GROUP BY library_id, month_no
)
SELECT library_id, arg_max(size, month_no) AS current_bytes,
       sum(size::HUGEINT * (2 * month_no - 37))::DOUBLE * 2 / sum((2 * month_no - 37) ** 2) AS bytes_per_month,
       sum(size)::DOUBLE / 36 + bytes_per_month * (48 - 18.5) AS forecast_bytes
FROM sizes GROUP BY library_id
"""

CATALOG_SEARCH = f"""
SELECT term, placement, row_id, library_id, disk_path, member_path, size_bytes
FROM (
    SELECT 'loose' AS placement, id AS row_id, library_id, full_path AS disk_path, NULL::VARCHAR AS member_path,
           size_bytes, name
    FROM file_entries WHERE is_dir = 0
    UNION ALL
    SELECT 'archived', id, library_id, archive_full_path, member_path, member_size, {member_name("member_path")}
    FROM archive_members WHERE member_path <> archive_full_path
) JOIN (VALUES ('rain'), ('door'), ('theme'), ('雨')) terms(term) ON contains({fold_ascii("name")}, term)
"""

NAME_CONFLICTS = """
SELECT lower(nfc_normalize(name)) AS name_key, count(*) AS file_count, count(DISTINCT size_bytes) AS size_count,
       count(DISTINCT library_id) AS library_count, min(size_bytes) AS smallest_bytes, max(size_bytes) AS largest_bytes
FROM file_entries WHERE is_dir = 0 AND size_bytes > 0
GROUP BY name_key HAVING size_count > 1
"""

_ALBUM = fold_ascii(r"string_split(parent_path, '\')[-1]")
_TITLE = fold_ascii(r"regexp_replace(name, '\.[^.]*$', '')")

LOSSY_VARIANTS = f"""
WITH tracks AS (SELECT *, {_ALBUM} AS album, {_TITLE} AS title FROM file_entries WHERE is_dir = 0 AND size_bytes > 0)
SELECT lossy.id AS entry_id, lossy.full_path, lossy.size_bytes, count(*) AS lossless_count,
       first(lossless.id ORDER BY lossless.size_bytes DESC, lossless.id) AS best_entry_id
FROM tracks lossy JOIN tracks lossless USING (album, title)
WHERE lossy.ext IN ('mp3', 'ogg', 'm4a') AND lossless.ext IN ('flac', 'wav', 'aiff')
GROUP BY lossy.id, lossy.full_path, lossy.size_bytes
"""
