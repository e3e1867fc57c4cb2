SELECT request_id, title, requested_at, received_at AS first_received_at, n_deliveries,
  CAST(epoch_us(received_at) - epoch_us(requested_at) AS BIGINT) AS delay_us
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn,
    count(*) OVER (PARTITION BY request_id) AS n_deliveries
  FROM title_requests
) WHERE rn = 1
