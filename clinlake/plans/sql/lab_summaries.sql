{layers}
SELECT * FROM lab_summaries
