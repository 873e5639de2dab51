SELECT * EXCLUDE (record) FROM landed_lines
