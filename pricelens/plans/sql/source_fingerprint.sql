SELECT file_id, path, coalesce(sha256(content), 'unknown') AS sha256 FROM landed_files
