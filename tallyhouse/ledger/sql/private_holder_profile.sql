SELECT symbol, national_id, snapshot_date AS last_seen, full_name, father_name, phone, shares AS last_shares,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY symbol) AS is_current
FROM private_register
QUALIFY national_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY symbol, national_id
    ORDER BY snapshot_date DESC, shares DESC, full_name, father_name NULLS FIRST, phone NULLS FIRST
)
