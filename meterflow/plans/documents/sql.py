"""Reference DuckDB SQL that produces the expected bill document results for tests."""

_FILES_CTE = """
files AS (
    SELECT feed, origin, file_name, coalesce(body, '') AS content, strlen(content) AS size_bytes,
           modified_at, count(*) OVER (PARTITION BY feed, origin, file_name) AS versions
    FROM landed_files WHERE feed IN ('bill_archive', 'bill_remote')
    QUALIFY row_number() OVER (
        PARTITION BY feed, origin, file_name ORDER BY modified_at DESC, file_id DESC) = 1)"""

BILL_DOCUMENT_INVENTORY = f"""
WITH {_FILES_CTE}
SELECT feed, origin, file_name,
       lower(regexp_extract(file_name, '[.]([^.]*)$', 1)) AS file_extension,
       size_bytes, modified_at, versions
FROM files"""

BILL_DOCUMENT_MIRROR = f"""
WITH {_FILES_CTE},
compared AS (
    SELECT origin, file_name,
           CASE WHEN a.feed IS NULL THEN 'added' WHEN r.feed IS NULL THEN 'kept'
                WHEN a.size_bytes <> r.size_bytes OR a.modified_at <> r.modified_at THEN 'replaced'
                ELSE 'unchanged' END AS outcome,
           if(outcome IN ('added', 'replaced'), r, a) AS result
    FROM (SELECT * FROM files WHERE feed = 'bill_archive') a
    FULL JOIN (SELECT * FROM files WHERE feed = 'bill_remote') r USING (origin, file_name))
SELECT origin, file_name, outcome, result.size_bytes, result.modified_at,
       sha256(result.content) AS content_sha256
FROM compared"""

BILL_DOCUMENT_DUPLICATES = f"""
SELECT origin, file_name, size_bytes, count(*) OVER (PARTITION BY content_sha256) AS copies,
       first_value(origin) OVER by_age AS first_origin,
       first_value(file_name) OVER by_age AS first_name
FROM ({BILL_DOCUMENT_MIRROR}) WHERE size_bytes > 0
WINDOW by_age AS (PARTITION BY content_sha256 ORDER BY modified_at, origin, file_name)
QUALIFY copies > 1"""

BILL_DOCUMENT_SILENT_CHANGES = f"""
WITH {_FILES_CTE}
SELECT origin, file_name, size_bytes, modified_at, sha256(a.content) AS archive_sha256,
       sha256(r.content) AS supplier_sha256
FROM files a JOIN files r USING (origin, file_name, size_bytes, modified_at)
WHERE a.feed = 'bill_archive' AND r.feed = 'bill_remote' AND a.content <> r.content"""
