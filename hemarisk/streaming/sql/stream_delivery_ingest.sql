-- uses: delivered_lines
SELECT kind, delivery_id, usable, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (line_no > 1 AND NOT accepted) AS n_rejected
FROM delivered_lines
GROUP BY ALL
