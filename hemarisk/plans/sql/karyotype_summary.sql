-- uses: patients
SELECT cohort, id,
       (text IS NULL)::INT AS cyto_missing,
       coalesce(len(string_split(text, '/')), 0)::INT AS cyto_n_clones,
       coalesce(
           len(regexp_extract_all(text, '(del|inv|t|dup|add|ins|der)\('))
           + len(regexp_extract_all(text, '(^|[,/ ])-\p{Nd}'))
           + len(regexp_extract_all(text, '\+\p{Nd}')), 0
       )::INT AS cyto_n_abn,
       coalesce(
           regexp_full_match(split_part(text, '/', 1), ' *46,(xx|xy)(\[\p{Nd}+\])? *'), false
       )::INT AS cyto_normal,
       (cyto_n_abn >= 3)::INT AS cyto_complex
FROM (
    SELECT cohort, id, regexp_replace(lower(cytogenetics), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g') AS text
    FROM patients
)
