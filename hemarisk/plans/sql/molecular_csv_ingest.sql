-- uses: delivered_lines
SELECT delivery_id, line_no,
       texts[list_position(header, 'ID')] AS id,
       texts[list_position(header, 'CHR')] AS chr,
       integers[list_position(header, 'START')] AS start_pos,
       integers[list_position(header, 'END')] AS end_pos,
       texts[list_position(header, 'REF')] AS ref_allele,
       texts[list_position(header, 'ALT')] AS alt_allele,
       texts[list_position(header, 'GENE')] AS gene,
       texts[list_position(header, 'PROTEIN_CHANGE')] AS protein_change,
       texts[list_position(header, 'EFFECT')] AS effect,
       decimals[list_position(header, 'VAF')] AS vaf
FROM delivered_lines
WHERE kind = 'molecular' AND accepted
