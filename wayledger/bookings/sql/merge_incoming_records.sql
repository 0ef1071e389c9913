SELECT * EXCLUDE (run_id, line_no)
FROM stated_rows SEMI JOIN added_records USING (run_id, line_no)
