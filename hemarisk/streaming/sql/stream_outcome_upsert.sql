-- uses: usable_labels, merge_outcome_updates
FROM merge_outcome_updates
JOIN (SELECT id, count(DISTINCT update_id) AS n_reports FROM usable_labels GROUP BY id) USING (id)
WHERE n_reports > 0
