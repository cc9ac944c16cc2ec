SELECT * FROM clinical_train ORDER BY id LIMIT 5
