-- uses: delivered_lines
SELECT delivery_id, line_no,
       texts[list_position(header, 'ID')] AS id,
       texts[list_position(header, 'CENTER')] AS center,
       decimals[list_position(header, 'BM_BLAST')] AS bm_blast,
       decimals[list_position(header, 'WBC')] AS wbc,
       decimals[list_position(header, 'ANC')] AS anc,
       decimals[list_position(header, 'MONOCYTES')] AS monocytes,
       decimals[list_position(header, 'HB')] AS hb,
       decimals[list_position(header, 'PLT')] AS plt,
       texts[list_position(header, 'CYTOGENETICS')] AS cytogenetics
FROM delivered_lines
WHERE kind = 'clinical' AND accepted
