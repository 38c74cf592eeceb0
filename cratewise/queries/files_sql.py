"""DuckDB SQL equivalents of the ``files`` queries. Coverage is partial because SQL cannot open archives."""

_REGULAR_FILES = (
    "FROM disk_files WHERE is_dir = 0 AND content IS NOT NULL AND link_target IS NULL"
)

CONTENT_DIGESTS = f"""
SELECT full_path, octet_length(content) AS size_bytes, md5(content) AS md5_hex, sha1(content) AS sha1_hex,
       sha256(content) AS sha256_hex
{_REGULAR_FILES}
"""

STAGED_DUPLICATE_SCAN = f"""
SELECT full_path, size_bytes, sha256_hex AS hash_value, count(*) OVER (PARTITION BY sha256_hex) AS copies
FROM ({CONTENT_DIGESTS}) QUALIFY count(*) OVER (PARTITION BY size_bytes) > 1
"""

_TEXT_FILES = rf"""
SELECT full_path, body, min(full_path) OVER (PARTITION BY body) AS path
FROM (SELECT full_path, try(decode(content)) AS body {_REGULAR_FILES} AND regexp_matches(full_path, '(?i)\.(txt|lrc)$'))
WHERE body IS NOT NULL
"""

SIMILAR_FILES = rf"""
WITH split AS (
    SELECT path, regexp_extract_all(lower(body), '[^ \t\n\v\f\r]+') AS words FROM ({_TEXT_FILES}) WHERE path = full_path
), shingled AS (
    SELECT path, list_distinct([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)])
           AS shingles
    FROM split
), items AS (
    SELECT path, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT a.path AS path_a, b.path AS path_b, count(*) AS shared_shingles,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM items a JOIN items b ON a.shingle = b.shingle AND a.path < b.path
GROUP BY a.path, b.path, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

SIMILAR_FILE_CLUSTERS = f"""
WITH RECURSIVE pairs AS ({SIMILAR_FILES}), links AS (
    SELECT path_a AS here, path_b AS there FROM pairs UNION ALL SELECT path_b, path_a FROM pairs
), reached(path, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = path WHERE origin < there
)
SELECT full_path, cluster_path, count(DISTINCT path) OVER same AS text_count, count(*) OVER same AS file_count
FROM ({_TEXT_FILES}) JOIN (SELECT path, min(origin) AS cluster_path FROM reached GROUP BY path) USING (path)
WINDOW same AS (PARTITION BY cluster_path)
"""
