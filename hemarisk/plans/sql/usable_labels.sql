-- Usable rows of the outcome table, which have no update_id, and of the follow-up reports.
SELECT id, try_cast(trim(os_years, ' ') AS DOUBLE) + 0 AS os_years, os_status <> 0 AS os_status,
       update_id, reported_at
FROM (FROM target_train UNION ALL BY NAME FROM outcome_updates) AS raw
WHERE regexp_full_match(raw.os_years, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(try_cast(trim(raw.os_years, ' ') AS DOUBLE))
  AND NOT isnan(raw.os_status)
