WITH f AS (
    SELECT file_id, path, landed_at, sha256(content) AS sha256 FROM landed_files WHERE content IS NOT NULL
), ranked AS (
    SELECT *, first_value(file_id) OVER (PARTITION BY sha256 ORDER BY landed_at, file_id) AS first_file_id FROM f
)
SELECT file_id, path, first_file_id, sha256 FROM ranked WHERE file_id <> first_file_id
