-- uses: patients, patient_tokens
WITH clones AS (
    SELECT cohort, id, regexp_replace(
        unnest(string_split(lower(coalesce(cytogenetics, '')), '/')),
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS clone
    FROM patients
), parsed AS (
    SELECT *, coalesce(TRY_CAST(regexp_extract(clone, '\[(?:cp)?([0-9]{1,6})\]$', 1) AS INT), 0) AS cells,
        TRY_CAST(regexp_extract(clone, '^([0-9]{1,6})(?:[-~]([0-9]{1,6}))?,', 1) AS INT) AS low,
        TRY_CAST(regexp_extract(clone, '^([0-9]{1,6})(?:[-~]([0-9]{1,6}))?,', 2) AS INT) AS high
    FROM clones
), totals AS (
    SELECT cohort, id, sum(cells)::BIGINT AS n_cells,
        sum(if(regexp_full_match(clone, '46,x[xy]\[(cp)?[0-9]{1,6}\]'), 0, cells))::BIGINT AS n_abnormal_cells,
        max(coalesce(greatest(low, high) < 46, false)::INT) AS hypodiploid,
        max(coalesce(least(low, high) > 46, false)::INT) AS hyperdiploid,
        bool_or(regexp_matches(clone, '(del|inv|t|dup|add|ins|der)\(')) AS rearranged
    FROM parsed GROUP BY cohort, id
), losses AS (
    SELECT cohort, id, count(*) AS n FROM patient_tokens WHERE starts_with(token, 'mono_') GROUP BY ALL
)
SELECT cohort, id, n_cells, n_abnormal_cells, n_abnormal_cells / nullif(n_cells, 0) AS abnormal_fraction,
    hypodiploid, hyperdiploid, (coalesce(n, 0) + rearranged::INT >= 2)::INT AS monosomal
FROM totals LEFT JOIN losses USING (cohort, id)
