SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM request_favorites f JOIN items USING (item_id) WHERE f.request_id = r.request_id)) AS n_cold,
       n_cold / n_requests AS cold_share
FROM rec_requests r GROUP BY 1
