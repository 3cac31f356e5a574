-- uses: judged_transactions
SELECT
  load_timestamp::DATE AS load_date,
  count(*) AS raw_rows,
  count(*) FILTER (version_rank > 1) AS superseded_rows,
  count(*) FILTER (version_rank = 1 AND outcome = 'CLEAN') AS clean_rows,
  count(*) FILTER (version_rank = 1 AND outcome NOT IN ('CLEAN', 'DROPPED')) AS rejected_rows,
  count(*) FILTER (version_rank = 1 AND outcome = 'DROPPED') AS dropped_rows
FROM judged_transactions
GROUP BY load_date
