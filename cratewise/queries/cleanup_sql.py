"""DuckDB SQL equivalents of the ``cleanup`` queries."""

from cratewise.queries.duplicates_sql import DUP_RANKED
from cratewise.queries.fragments_sql import (
    HAS_CONTENT,
    IS_HASHED,
    fold_ascii,
    join_path,
    total,
)
from cratewise.queries.rescans_sql import (
    RESCAN_CHANGES,
    RESCAN_MERGE,
    SILENT_CORRUPTION,
)

# Builds the delete plan. Expects a table or CTE named `ranked`.
_PLAN_FROM_RANKED = """
SELECT *, (rn = 1)::INT AS is_keep, (rn > 1 AND safety_status = 'OK')::INT AS delete_flag,
       delete_flag * size_bytes AS bytes_to_free, 0 AS verify_flag, 'auto: rn>1, single keep per hash' AS reason
FROM (
    SELECT *,
           count(*) OVER same AS group_size,
           (sum(size_bytes) OVER same)::BIGINT AS group_bytes_total,
           (count(*) FILTER (rn = 1) OVER same > 0)::INT AS group_has_rn1,
           (count(*) FILTER (rn = 1) OVER same > 1)::INT AS group_multi_rn1,
           max(library_id) FILTER (rn = 1) OVER same AS keeper_library_id,
           CASE count(*) FILTER (rn = 1) OVER same
               WHEN 0 THEN 'ERROR_NO_KEEP'
               WHEN 1 THEN if(bool_or(rn = 1 AND path_rows > 1) OVER same, 'ERROR_SAME_PATH', 'OK')
               ELSE 'ERROR_MULTI_KEEP'
           END AS safety_status
    FROM (SELECT *, count(*) OVER (PARTITION BY hash_value, full_path) AS path_rows FROM ranked)
    WINDOW same AS (PARTITION BY hash_value)
)
"""

PLAN_ROWS = f"WITH ranked AS ({DUP_RANKED}) {_PLAN_FROM_RANKED}"

# Omits id, which can be any unique positive number.
DELETE_PLAN = f"""
SELECT entry_id, hash_value, library_id, full_path, rn, size_bytes, is_keep, delete_flag, verify_flag, reason,
       safety_status, group_size, group_has_rn1, group_multi_rn1, group_bytes_total, bytes_to_free
FROM ({PLAN_ROWS})
"""

_LAST_ACTION = "QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY acted_at DESC, action_id DESC) = 1"

DELETE_PLAN_EDITED = f"""
WITH edits AS (
    SELECT entry_id, new_rn FROM review_actions WHERE verdict = 'set_rank' AND new_rn IS NOT NULL {_LAST_ACTION}
), ranked AS (
    SELECT r.* REPLACE (coalesce(new_rn, rn) AS rn), (new_rn IS NOT NULL)::INT AS edited
    FROM ({DUP_RANKED}) r LEFT JOIN edits USING (entry_id)
)
SELECT entry_id, hash_value, library_id, full_path, rn, size_bytes, is_keep, delete_flag, edited, safety_status,
       group_size, group_has_rn1, group_multi_rn1, group_bytes_total, bytes_to_free
FROM ({_PLAN_FROM_RANKED})
"""

GROUP_STATS = f"""
SELECT DISTINCT hash_value, group_size, group_bytes_total, group_has_rn1, group_multi_rn1 FROM ({DELETE_PLAN_EDITED})
"""

REVIEW_EXPORT = f"""
SELECT entry_id, hash_value, library_id, full_path, size_bytes, group_size, is_keep, delete_flag, verify_flag,
       safety_status, rn
FROM ({PLAN_ROWS}) WHERE delete_flag = 1
"""

_IN_CLEANUP_LIBRARY = (
    r"library_id = (SELECT min(id) FROM libraries WHERE root_path = 'D:\AA')"
)
_PAIR_LABEL = (
    f"if({_IN_CLEANUP_LIBRARY} AND group_size = 2, 'group_size=2, AA library', NULL)"
)
_SCRATCH_LABEL = rf"if({_IN_CLEANUP_LIBRARY} AND starts_with({fold_ascii('full_path')}, 'd:\aa\temp\'), 'AA\temp', NULL)"
_TRUSTED_LABEL = r"""
if(keeper_library_id = (SELECT min(id) FROM libraries WHERE root_path = 'D:\cleaned'), 'duplicate of cleaned', NULL)
"""


def _build_approval_sql(*label_exprs: str) -> str:
    return f"""
    SELECT * REPLACE ((rule IS NOT NULL)::INT AS verify_flag, concat_ws('; auto-verified: ', reason, rule) AS reason)
    FROM (SELECT *, if(delete_flag = 1, coalesce({", ".join(label_exprs)}), NULL) AS rule FROM ({PLAN_ROWS}))
    """


_APPROVED = _build_approval_sql(_PAIR_LABEL, _SCRATCH_LABEL, _TRUSTED_LABEL)
_ONE_RULE_COLUMNS = (
    "entry_id, hash_value, library_id, delete_flag, verify_flag, reason, bytes_to_free"
)

APPROVE_BY_GROUP_SIZE = (
    f"SELECT {_ONE_RULE_COLUMNS} FROM ({_build_approval_sql(_PAIR_LABEL)})"
)
APPROVE_BY_FOLDER = (
    f"SELECT {_ONE_RULE_COLUMNS} FROM ({_build_approval_sql(_SCRATCH_LABEL)})"
)
APPROVE_BY_KEEPER = (
    f"SELECT {_ONE_RULE_COLUMNS} FROM ({_build_approval_sql(_TRUSTED_LABEL)})"
)

APPLY_APPROVALS = f"""
SELECT entry_id, hash_value, library_id, full_path, delete_flag, verify_flag, reason, safety_status, bytes_to_free
FROM ({_APPROVED})
"""

APPROVED_TOTALS = f"""
SELECT count(*) AS files_marked_for_delete, sum(bytes_to_free)::BIGINT AS bytes_to_free
FROM ({_APPROVED}) WHERE verify_flag = 1
"""

SAVINGS_BY_FOLDER = f"""
SELECT e.library_id, parent_path, count(*) AS file_count, {total("delete_flag")} AS flagged_files,
       {total("p.bytes_to_free")} AS bytes_to_free, {total("verify_flag")} AS approved_files,
       {total("verify_flag * p.bytes_to_free")} AS approved_bytes, (flagged_files = file_count)::INT AS emptied
FROM file_entries e LEFT JOIN ({_APPROVED}) p ON p.entry_id = e.id
WHERE is_dir = 0
GROUP BY e.library_id, parent_path HAVING flagged_files > 0
"""

LATEST_DECISIONS = f"SELECT * FROM review_actions WHERE verdict IN ('approve', 'reject') {_LAST_ACTION}"

_PLAN_WITH_DECISIONS = f"""
SELECT p.* REPLACE (coalesce((verdict = 'approve')::INT, p.verify_flag) AS verify_flag),
       CASE WHEN verdict IS NOT NULL THEN 'reviewer' WHEN p.verify_flag = 1 THEN 'rule' END AS decided_by,
       reviewer, acted_at::TIMESTAMP AS decided_at
FROM ({_APPROVED}) p LEFT JOIN ({LATEST_DECISIONS}) d ON d.entry_id = if(delete_flag = 1, p.entry_id, NULL)
"""

MANUAL_APPROVALS = f"""
SELECT entry_id, hash_value, delete_flag, verify_flag, decided_by, reviewer, decided_at, bytes_to_free FROM ({_PLAN_WITH_DECISIONS})
"""

PLAN_RECHECK = f"""
WITH plan AS ({_APPROVED}), changes AS ({RESCAN_CHANGES}), states AS (
    SELECT plan.*, coalesce(change_type, 'not_scanned') AS state
    FROM plan LEFT JOIN changes USING (library_id, full_path)
)
SELECT c.entry_id, k.entry_id AS keeper_entry_id, c.state AS copy_state, k.state AS keeper_state,
       CASE WHEN list_has_any([c.state, k.state], ['removed', 'changed', 'unreadable']) THEN 'unsafe'
            WHEN c.state = 'unchanged' AND k.state = 'unchanged' THEN 'safe'
            ELSE 'unverified' END AS verdict,
       c.bytes_to_free
FROM states c JOIN states k ON k.hash_value = c.hash_value AND k.rn = 1
WHERE c.verify_flag = 1
"""

RECORD_OUTCOMES = f"""
SELECT p.entry_id, verify_flag, count(event_id) AS attempts,
       (max(ts) FILTER (g.error_msg IS NULL))::TIMESTAMP AS deleted_at,
       last(g.error_msg ORDER BY ts, event_id) AS error_msg
FROM ({_PLAN_WITH_DECISIONS}) p
LEFT JOIN (SELECT DISTINCT * FROM deletion_log) g ON g.entry_id = if(verify_flag = 1, p.entry_id, NULL)
GROUP BY p.entry_id, verify_flag
"""

DELETION_AUDIT = f"""
WITH deleted AS (
    SELECT entry_id, max(ts)::TIMESTAMP AS deleted_at FROM deletion_log WHERE error_msg IS NULL GROUP BY entry_id
), plan AS (
    SELECT p.*, count(*) FILTER (deleted_at IS NULL) OVER (PARTITION BY hash_value) AS copies_left
    FROM ({_PLAN_WITH_DECISIONS}) p LEFT JOIN deleted USING (entry_id)
)
SELECT d.entry_id, e.full_path, deleted_at,
       CASE WHEN e.id IS NULL THEN 'unknown_entry' WHEN p.entry_id IS NULL THEN 'not_planned'
            WHEN is_keep = 1 THEN 'keeper' ELSE 'not_approved' END AS finding,
       copies_left
FROM deleted d LEFT JOIN file_entries e ON e.id = d.entry_id LEFT JOIN plan p ON p.entry_id = d.entry_id
WHERE verify_flag IS DISTINCT FROM 1
"""

REPLAN_AFTER_CLEANUP = f"""
WITH remaining AS (
    SELECT * FROM file_entries WHERE id NOT IN (SELECT entry_id FROM deletion_log WHERE error_msg IS NULL)
)
SELECT entry_id, later.hash_value, earlier.rn AS old_rn, later.rn, group_size, safety_status, delete_flag, bytes_to_free
FROM (WITH file_entries AS (FROM remaining) FROM ({PLAN_ROWS})) later JOIN ({DUP_RANKED}) earlier USING (entry_id)
"""

PLAN_VIOLATIONS = f"""
WITH fates AS (
    SELECT p.*, CASE WHEN old_id IS NULL THEN 'gone'
                     WHEN e.size_bytes IS DISTINCT FROM p.size_bytes OR e.hash_value IS DISTINCT FROM p.hash_value
                     THEN 'changed' END AS fate
    FROM ({PLAN_ROWS}) p LEFT JOIN ({RESCAN_MERGE}) e ON old_id = entry_id
), both_fates AS (
    SELECT *, if(delete_flag = 1, max(fate) FILTER (rn = 1) OVER (PARTITION BY hash_value), NULL) AS keeper_fate
    FROM fates
)
SELECT entry_id, violation, library_id, full_path, hash_value, size_bytes, is_keep, delete_flag
FROM both_fates, unnest(['entry_' || fate, 'keeper_' || keeper_fate]) found(violation)
WHERE violation IS NOT NULL
"""

DECISIONS_TO_DELETION_LISTS = f"""
WITH facts AS (
    SELECT p.*, entry_id IN (SELECT entry_id FROM deletion_log WHERE error_msg IS NULL) AS deleted,
           entry_id IN (SELECT entry_id FROM ({SILENT_CORRUPTION})) OR unreadable IS NOT NULL AS suspect,
           library_id IN (SELECT library_id FROM scan_sightings) AS scanned
    FROM ({_PLAN_WITH_DECISIONS}) p
    LEFT JOIN (
        SELECT library_id, full_path, true AS unreadable FROM ({RESCAN_CHANGES}) WHERE change_type = 'unreadable'
    ) USING (library_id, full_path)
)
SELECT c.entry_id, c.library_id, c.full_path, k.entry_id AS keeper_entry_id, c.verify_flag,
       c.verify_flag * (SELECT count(DISTINCT event_id) FROM deletion_log g WHERE g.entry_id = c.entry_id) AS attempts,
       CASE WHEN c.deleted THEN 'deleted' WHEN c.verify_flag = 0 THEN 'unapproved' WHEN k.deleted THEN 'keeper_deleted'
            WHEN c.suspect OR k.suspect OR c.entry_id IN (SELECT entry_id FROM ({PLAN_VIOLATIONS})) THEN 'unsafe'
            WHEN c.scanned AND k.scanned THEN 'listed' ELSE 'unverified' END AS state,
       c.bytes_to_free
FROM facts c JOIN facts k ON k.hash_value = c.hash_value AND k.rn = 1
WHERE c.delete_flag = 1
"""

# Computes the keeper ranking criteria. Expects a table or CTE named `rooted` with each file's library root_path.
_RANKING_CRITERIA = rf"""
SELECT *, (len(string_split(folder_path, sep)) - 1)::INT AS depth,
       coalesce((
           SELECT arg_min(pref_rank, rule_no) FROM folder_preferences
           WHERE folder_path = folder OR starts_with({fold_ascii("folder_path")}, {fold_ascii("subtree")} || sep)
       ), 99)::INT AS pref_rank
FROM (
    SELECT *, if(starts_with(root_path, '/'), '/', '\') AS sep,
           if(parent_path = '.', root_path, {join_path("root_path", "parent_path", "sep")}) AS folder_path
    FROM rooted
)
"""
_KEEPER_ORDER = "pref_rank, depth, length(folder_path), folder_path, name"


def build_cross_catalog_plan_sql(**catalogs: tuple[str, str]) -> str:
    """Build the SQL for a cross-catalog delete plan from ``name=(entries_table, libraries_table)`` arguments."""
    files_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS catalog, e.* RENAME (id AS entry_id), root_path
            FROM {entries_table} e LEFT JOIN {libraries_table} l ON l.id = e.library_id WHERE {IS_HASHED}"""
        for name, (entries_table, libraries_table) in catalogs.items()
    )
    return f"""
    WITH rooted AS (
        FROM ({files_sql}) QUALIFY count(*) OVER (PARTITION BY size_bytes, hash_value) > 1 AND root_path IS NOT NULL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY hash_value ORDER BY {_KEEPER_ORDER}, catalog, entry_id)::INT AS rn
        FROM ({_RANKING_CRITERIA})
    ) {_PLAN_FROM_RANKED}
    """


CROSS_PLATFORM_PLAN = f"""
SELECT catalog, entry_id, library_id, full_path, folder_path, hash_value, size_bytes, pref_rank, depth, rn, group_size,
       safety_status, delete_flag, bytes_to_free
FROM ({build_cross_catalog_plan_sql(main=("file_entries", "libraries"), tree=("tree_entries", "tree_libraries"))})
"""

# Omits target_path, which can be any unused path when a file is renamed.
CONSOLIDATION_PLAN = rf"""
WITH rooted AS (
    SELECT e.* RENAME (id AS entry_id), root_path FROM file_entries e JOIN libraries l ON l.id = e.library_id
    WHERE {HAS_CONTENT}
), sources AS (
    SELECT *, count(*) OVER same AS copies, concat_ws('\', 'D:\cleaned', nullif(parent_path, '.'), name) AS wanted_path,
           {fold_ascii("wanted_path")} AS place
    FROM ({_RANKING_CRITERIA})
    WINDOW same AS (PARTITION BY size_bytes, hash_value)
    QUALIFY row_number() OVER (same ORDER BY {_KEEPER_ORDER}, entry_id) = 1
        AND NOT bool_or(library_id = (SELECT min(id) FROM libraries WHERE root_path = 'D:\cleaned')) OVER same
)
SELECT entry_id, library_id, full_path, size_bytes, hash_value, copies, wanted_path,
       (place IN (SELECT {fold_ascii("full_path")} FROM file_entries)
        OR entry_id > min(entry_id) OVER (PARTITION BY place))::INT AS renamed
FROM sources
"""

INDEXED_DELETE_PLAN = DELETE_PLAN

PLAN_UPDATE = rf"""
WITH stored AS MATERIALIZED ({_PLAN_WITH_DECISIONS}), merged AS MATERIALIZED ({RESCAN_MERGE}), refreshed AS MATERIALIZED (
    SELECT id, m.*, parent_path, name, is_dir FROM merged m JOIN file_entries e ON id = old_id
    UNION ALL BY NAME
    SELECT (SELECT max(id) FROM file_entries) + row_number() OVER (ORDER BY library_id, full_path) AS id, m.*,
           string_split(full_path, '\')[-1] AS name, 0 AS is_dir,
           coalesce(nullif(trim(regexp_replace(
               if(starts_with(full_path, prefix), full_path[length(prefix) + 1:], ''), '[^\\]*$', ''
           ), '\'), ''), '.') AS parent_path
    FROM merged m
    LEFT JOIN (SELECT id AS library_id, {join_path("root_path", "''")} AS prefix FROM libraries) USING (library_id)
    WHERE old_id IS NULL
), rebuilt AS (
    SELECT p.*, old_id, merge_action
    FROM (WITH file_entries AS (FROM refreshed) FROM ({PLAN_ROWS})) p JOIN refreshed ON id = entry_id
), states AS (
    SELECT hash_value, CASE WHEN earlier.ids IS NULL THEN 'new'
                            WHEN earlier.ids = later.ids AND all_kept THEN 'untouched'
                            ELSE 'replanned' END AS group_state
    FROM (
        SELECT hash_value, list(entry_id ORDER BY entry_id) AS ids, bool_and(merge_action = 'kept') AS all_kept
        FROM rebuilt GROUP BY ALL
    ) later
    LEFT JOIN (SELECT hash_value, list(entry_id ORDER BY entry_id) AS ids FROM stored GROUP BY ALL) earlier
    USING (hash_value)
)
SELECT r.hash_value, r.rn, old_id, r.library_id, r.full_path, r.size_bytes, r.group_size, r.safety_status,
       r.delete_flag, if(group_state = 'untouched', s.verify_flag, 0) AS verify_flag, r.bytes_to_free, group_state
FROM rebuilt r JOIN states USING (hash_value) LEFT JOIN stored s USING (entry_id)
"""

RECOVERY_PLAN = f"""
WITH files AS (
    SELECT *, id IN (SELECT entry_id FROM deletion_log WHERE error_msg IS NULL) AS deleted,
           id IN (SELECT entry_id FROM ({SILENT_CORRUPTION})) AS corrupt
    FROM file_entries
), sound AS (
    SELECT full_path FROM files WHERE is_dir = 0
    EXCEPT SELECT full_path FROM files WHERE deleted OR corrupt
    EXCEPT SELECT full_path FROM ({RESCAN_CHANGES}) WHERE change_type IN ('removed', 'changed', 'unreadable')
), sources AS (
    FROM (
        SELECT 'copy' AS remedy, id, library_id, full_path, size_bytes, hash_value FROM files WHERE is_dir = 0
        UNION ALL SELECT 'extract', id, library_id, archive_full_path, member_size, hash_value FROM archive_members
    ) SEMI JOIN sound USING (full_path) WHERE hash_value <> ''
)
SELECT f.id AS entry_id, f.library_id, f.full_path, f.size_bytes, if(deleted, 'deleted', 'corrupt') AS cause,
       coalesce(s.remedy, if(f.size_bytes IS NOT NULL AND f.hash_value <> '', 'lost', 'unknown')) AS remedy,
       s.id AS source_id, s.full_path AS source_path
FROM files f
LEFT JOIN sources s ON s.size_bytes = f.size_bytes AND {fold_ascii("s.hash_value")} = {fold_ascii("f.hash_value")}
WHERE is_dir = 0 AND if(deleted, f.id IN (SELECT entry_id FROM ({DELETION_AUDIT})), corrupt)
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.remedy, s.library_id <> f.library_id, s.id) = 1
"""
