SELECT snapshot_id, row_number() OVER (ORDER BY written_at DESC, snapshot_id DESC) AS recency
FROM snapshot_runs
WHERE finished
