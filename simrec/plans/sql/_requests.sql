requests AS (
  SELECT request_id, title FROM (
    SELECT request_id, title,
      row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM title_requests
  ) WHERE rn = 1
)
