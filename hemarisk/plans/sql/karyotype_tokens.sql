-- uses: patient_tokens
SELECT id, token FROM patient_tokens WHERE cohort = 'train'
