SELECT file_id, status, if(status = 'ok', len(records), NULL) AS record_count FROM {{checked_files}}
