"""DuckDB SQL equivalents of the ``overlap`` queries. Set similarity is computed by brute force."""

from cratewise.queries.fragments_sql import HAS_CONTENT, member_name, total
from cratewise.queries.reports_sql import FILES_UNDER_FOLDERS

IDENTICAL_FOLDERS = f"""
WITH files AS (
    SELECT DISTINCT library_id, folder, parent_path[length(folder) + 1:] AS below, name, size_bytes, hash_value
    FROM ({FILES_UNDER_FOLDERS}) WHERE folder <> '.'
), trees AS (
    SELECT library_id, folder, count(*) AS file_count, {total("size_bytes")} AS total_bytes,
           list_sort(list([below, name, size_bytes::VARCHAR, hash_value])) AS manifest
    FROM files GROUP BY library_id, folder
    HAVING bool_and(size_bytes IS NOT NULL AND coalesce(hash_value, '') <> '') AND total_bytes <> 0
)
SELECT library_id, folder, file_count, total_bytes, count(*) OVER (PARTITION BY manifest) AS copies,
       first_value(library_id) OVER in_order AS first_library_id, first_value(folder) OVER in_order AS first_folder
FROM trees WINDOW in_order AS (PARTITION BY manifest ORDER BY library_id, folder)
QUALIFY copies > 1
"""

_FOLDER_CONTENTS = f"""
SELECT *, dense_rank() OVER (ORDER BY library_id, parent_path) AS folder_no,
       count(*) OVER (PARTITION BY library_id, parent_path) AS set_size
FROM (SELECT DISTINCT library_id, parent_path, size_bytes, hash_value FROM file_entries WHERE {HAS_CONTENT})
"""

_FOLDER_PAIRS = """
SELECT a.folder_no AS no_a, b.folder_no AS no_b, a.library_id AS library_a, a.parent_path AS folder_a,
       b.library_id AS library_b, b.parent_path AS folder_b, count(*) AS shared_contents,
       sum(size_bytes)::BIGINT AS shared_bytes, count(*) / (min(a.set_size + b.set_size) - count(*)) AS jaccard
FROM held a JOIN held b USING (size_bytes, hash_value) WHERE a.folder_no < b.folder_no
GROUP BY ALL HAVING shared_contents >= 3 AND jaccard >= 0.5
"""

FOLDER_OVERLAP = f"WITH held AS ({_FOLDER_CONTENTS}) SELECT * EXCLUDE (no_a, no_b) FROM ({_FOLDER_PAIRS})"

FOLDER_FAMILIES = f"""
WITH RECURSIVE held AS ({_FOLDER_CONTENTS}), pairs AS ({_FOLDER_PAIRS}), links AS (
    SELECT no_a AS here, no_b AS there FROM pairs UNION ALL SELECT no_b, no_a FROM pairs
), reached(folder_no, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = folder_no WHERE origin < there
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY family_no, size_bytes, hash_value) AS copy_no
    FROM held JOIN (SELECT folder_no, min(origin) AS family_no FROM reached GROUP BY folder_no) USING (folder_no)
)
SELECT DISTINCT library_id, parent_path, arg_min(library_id, folder_no) OVER same AS family_library_id,
       arg_min(parent_path, folder_no) OVER same AS family_folder, count(DISTINCT folder_no) OVER same AS folder_count,
       (sum(size_bytes) OVER same)::BIGINT AS stored_bytes,
       (sum(size_bytes) FILTER (copy_no = 1) OVER same)::BIGINT AS merged_bytes
FROM grouped WINDOW same AS (PARTITION BY family_no)
"""

_LIBRARY_CONTENTS = f"SELECT DISTINCT library_id, size_bytes, hash_value FROM file_entries WHERE {HAS_CONTENT}"

LIBRARY_OVERLAP = f"""
WITH held AS (SELECT *, sum(size_bytes) OVER (PARTITION BY library_id) AS own_bytes FROM ({_LIBRARY_CONTENTS}))
SELECT a.library_id, b.library_id AS other_library_id, count(*) AS shared_contents,
       sum(size_bytes)::BIGINT AS shared_bytes, sum(size_bytes) / min(a.own_bytes) AS covered_share
FROM held a JOIN held b USING (size_bytes, hash_value) WHERE a.library_id <> b.library_id
GROUP BY a.library_id, b.library_id
"""

SOLE_COPIES = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY size_bytes, hash_value) = 1 AS is_sole FROM ({_LIBRARY_CONTENTS})
), unchecked AS (
    SELECT library_id,
           count(*) FILTER (is_dir = 0 AND (size_bytes IS NULL OR size_bytes > 0 AND coalesce(hash_value, '') = ''))
           AS unchecked_files
    FROM file_entries GROUP BY library_id
)
SELECT library_id, count(size_bytes) AS content_count, {total("size_bytes")} AS content_bytes,
       count(*) FILTER (is_sole) AS sole_contents, {total("if(is_sole, size_bytes, 0)")} AS sole_bytes, unchecked_files
FROM unchecked LEFT JOIN held USING (library_id) GROUP BY library_id, unchecked_files
"""

LIBRARY_COVER = f"""
WITH RECURSIVE contents AS (
    SELECT size_bytes, list(library_id) AS holders FROM ({_LIBRARY_CONTENTS}) GROUP BY size_bytes, hash_value
), picks(pick_no, picked, new_contents, new_bytes) AS (
    SELECT 0, []::BIGINT[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT pick_no + 1, list_append(picked, holder), count(*), sum(size_bytes)::BIGINT
    FROM (
        SELECT pick_no, picked, size_bytes, unnest(holders) AS holder
        FROM picks JOIN contents ON NOT list_has_any(holders, picked)
    ) GROUP BY pick_no, picked, holder
    QUALIFY row_number() OVER (ORDER BY sum(size_bytes) DESC, holder) = 1
)
SELECT pick_no, picked[-1] AS library_id, new_contents, new_bytes,
       (sum(new_bytes) OVER (ORDER BY pick_no))::BIGINT AS gathered_bytes
FROM picks WHERE pick_no > 0
"""

_ARCHIVE_ITEMS = f"""
SELECT DISTINCT library_id, archive_full_path, {member_name("member_path")} AS name, member_size AS size_bytes
FROM archive_members WHERE member_size > 0 AND member_path <> archive_full_path
"""

EXTRACTED_ARCHIVES = f"""
SELECT library_id, archive_full_path, count(*) AS item_count, count(*) FILTER (is_found) AS found_items,
       {total("if(is_found, size_bytes, 0)")} AS found_bytes, bool_and(is_found)::INT AS fully_extracted
FROM (
    SELECT *, EXISTS (FROM file_entries e WHERE is_dir = 0 AND e.name = i.name AND e.size_bytes = i.size_bytes)
              AS is_found
    FROM ({_ARCHIVE_ITEMS}) i
) GROUP BY library_id, archive_full_path
"""

REDUNDANT_ARCHIVES = f"""
SELECT library_id, archive_full_path, count(*) AS member_count,
       count(*) FILTER (member_size IS NULL OR coalesce(hash_value, '') = '') AS unchecked,
       count(*) FILTER (is_loose) AS loose_members, {total("if(is_loose, member_size, 0)")} AS loose_bytes,
       bool_and(is_loose)::INT AS is_redundant
FROM (
    SELECT *, EXISTS (FROM file_entries WHERE {HAS_CONTENT} AND size_bytes = member_size AND hash_value = m.hash_value)
              AS is_loose
    FROM archive_members m WHERE member_path <> archive_full_path AND member_size IS DISTINCT FROM 0
) GROUP BY library_id, archive_full_path
"""

REPACKED_ARCHIVES = f"""
SELECT library_id, archive_full_path, item_count, unpacked_bytes, count(*) OVER (PARTITION BY items) AS copies,
       first_value(library_id) OVER in_order AS first_library_id,
       first_value(archive_full_path) OVER in_order AS first_archive
FROM (
    SELECT library_id, archive_full_path, count(*) AS item_count, {total("size_bytes")} AS unpacked_bytes,
           list_sort(list([name, size_bytes::VARCHAR])) AS items
    FROM ({_ARCHIVE_ITEMS}) GROUP BY library_id, archive_full_path
) WINDOW in_order AS (PARTITION BY items ORDER BY library_id, archive_full_path)
QUALIFY copies > 1
"""

# Similarity ties are broken by the lowest library ID, then archive path.
CLOSEST_ARCHIVES = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY library_id, archive_full_path) AS item_count
    FROM ({_ARCHIVE_ITEMS}) QUALIFY item_count >= 3
), pairs AS (
    SELECT a.library_id, a.archive_full_path, b.library_id AS match_library_id, b.archive_full_path AS match_archive,
           count(*) / (min(a.item_count + b.item_count) - count(*)) AS jaccard
    FROM items a JOIN items b USING (name, size_bytes)
    GROUP BY ALL HAVING jaccard >= 0.7 AND jaccard < 1
)
SELECT library_id, archive_full_path, item_count, match_library_id, match_archive, jaccard
FROM (SELECT DISTINCT library_id, archive_full_path, item_count FROM items)
LEFT JOIN pairs USING (library_id, archive_full_path)
QUALIFY row_number() OVER (
    PARTITION BY library_id, archive_full_path ORDER BY jaccard DESC, match_library_id, match_archive
) = 1
"""

LOOSE_FILES_IN_ARCHIVES = f"""
SELECT e.id AS entry_id, full_path, size_bytes, count(*) AS member_count,
       count(DISTINCT (m.library_id, archive_full_path)) AS archive_count, min(m.id) AS first_member_id
FROM (FROM file_entries WHERE {HAS_CONTENT}) e
JOIN archive_members m ON m.member_size = e.size_bytes AND m.hash_value = e.hash_value
GROUP BY e.id, full_path, size_bytes
"""
