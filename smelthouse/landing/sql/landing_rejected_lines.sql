-- The lines that have a reason for being rejected.
SELECT file_path, line_no, reason, line_text FROM landed_verdicts WHERE reason IS NOT NULL
