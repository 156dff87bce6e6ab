-- uses: parsed_log_lines
SELECT record_offset, log_file, reason, line FROM parsed_log_lines WHERE reason IS NOT NULL
