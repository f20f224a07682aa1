-- Case summaries with their random training / validation assignment.
SELECT c.*, s.is_validation FROM case_summary c JOIN split_random s USING (case_id)
