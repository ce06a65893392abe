WITH hits AS (
  SELECT request_id, rank, chunk_id FROM (
    SELECT q.request_id, c.chunk_id,
           list_sum(list_transform(list_zip(q.embedding, c.embedding),
                    lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2)) AS distance,
           row_number() OVER (PARTITION BY q.request_id ORDER BY distance, c.chunk_id) AS rank
    FROM question_embeddings q JOIN guideline_chunks c ON len(q.embedding) = len(c.embedding)
    WHERE q.embedding IS NOT NULL AND c.embedding IS NOT NULL
  ) WHERE rank <= 4
)
SELECT h.request_id,
       string_agg('[Page ' || coalesce(CAST(c.page AS VARCHAR), '?') || '] ' || c.text, chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY h.rank) AS passages
FROM hits h JOIN guideline_chunks c ON h.chunk_id = c.chunk_id
GROUP BY h.request_id
