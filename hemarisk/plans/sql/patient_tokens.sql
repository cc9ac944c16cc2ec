-- uses: patients
SELECT DISTINCT cohort, id, unnest(flatten([
    ['del_' || w FOR w IN regexp_extract_all(text, 'del\(([\pL\pN_]+)\)', 1)],
    ['inv_' || w FOR w IN regexp_extract_all(text, 'inv\(([\pL\pN_]+)\)', 1)],
    ['add_' || w FOR w IN regexp_extract_all(text, 'add\(([\pL\pN_]+)\)', 1)],
    ['der_' || w FOR w IN regexp_extract_all(text, 'der\(([\pL\pN_]+)\)', 1)],
    ['dup_' || w FOR w IN regexp_extract_all(text, 'dup\(([\pL\pN_]+)\)', 1)],
    ['iso_' || w FOR w IN regexp_extract_all(text, '(?:i|idic)\(([\pL\pN_]+)\)', 1)],
    ['t_' || list_aggregate(list_sort(regexp_extract_all(w, '[\pL\pN_]+')), 'string_agg', '_')
     FOR w IN regexp_extract_all(text, 't\(([^)]+)\)', 1) IF regexp_matches(w, '[\pL\pN_]')],
    ['mono_' || w FOR w IN regexp_extract_all(text, '(?:^|[,/\t-\r\x1c-\x1f\x85\pZ])-(\p{Nd}+)', 1)],
    ['tri_' || w FOR w IN regexp_extract_all(text, '\+(\p{Nd}+)', 1)],
    ['loss_' || w FOR w IN ['x', 'y'] IF contains(text, '-' || w)]
])) AS token
FROM (SELECT cohort, id, lower(cytogenetics) AS text FROM patients WHERE cytogenetics IS NOT NULL)
