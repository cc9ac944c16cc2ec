-- uses: usable_labels
SELECT id, os_years, os_status FROM usable_labels WHERE update_id IS NULL
