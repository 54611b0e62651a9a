-- uses: newest_private_rows
WITH contacts AS (
    SELECT national_id, full_name, trim(translate(phone, '۰۱۲۳۴۵۶۷۸۹', '0123456789'), ' ') AS cleaned
    FROM private_register WHERE national_id IS NOT NULL AND cleaned <> ''
    QUALIFY row_number() OVER (PARTITION BY national_id ORDER BY snapshot_date DESC, symbol, cleaned, full_name) = 1
)
SELECT national_id, full_name, cleaned AS phone, coalesce(n, 0) AS companies_held, full_name || ': ' || n AS notice
FROM contacts
LEFT JOIN (SELECT national_id, count(DISTINCT symbol) AS n FROM newest_private_rows WHERE shares > 0 GROUP BY 1)
    USING (national_id)
