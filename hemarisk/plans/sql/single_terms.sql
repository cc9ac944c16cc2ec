-- uses: term_support
SELECT kind, term, support,
       row_number() OVER (PARTITION BY kind ORDER BY if(kind = 'gene', -support, 0), term)::INT
           AS position
FROM term_support
WHERE kept
