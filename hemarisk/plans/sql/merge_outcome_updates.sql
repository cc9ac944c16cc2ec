-- uses: usable_labels
SELECT id, os_years, os_status, update_id
FROM usable_labels
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY reported_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
