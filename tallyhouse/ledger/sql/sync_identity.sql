WITH records AS (
    SELECT *, repeat('0', 10 - length(legal_id)) || legal_id AS padded FROM share_register
    QUALIFY row_number() OVER (PARTITION BY padded ORDER BY report_date DESC, symbol, holder) = 1
)
SELECT p.symbol, snapshot_date, p.national_id, p.shares,
       coalesce(r.birth_date, p.birth_date) AS birth_date, coalesce(r.issue_place, p.issue_place) AS issue_place,
       coalesce(r.father_name, p.father_name) AS father_name, coalesce(r.holder, p.exchange_code) AS exchange_code,
       r.holder IS NOT NULL AS matched
FROM private_register p LEFT JOIN records r ON padded = repeat('0', 10 - length(p.national_id)) || p.national_id
