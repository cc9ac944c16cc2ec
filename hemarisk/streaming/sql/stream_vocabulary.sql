-- uses: term_support
FROM term_support WHERE kind <> 'token'
