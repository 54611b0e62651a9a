-- uses: register_rows
WITH held AS (
    SELECT repeat('0', 10 - length(national_id)) || national_id AS investor, 'listed' AS register_kind, symbol, as_of,
           sum(if(report_date = as_of, shares, 0))::BIGINT AS shares
    FROM register_rows GROUP BY ALL
    UNION ALL
    SELECT repeat('0', 10 - length(national_id)) || national_id, 'private', symbol, as_of,
           coalesce(max(shares) FILTER (snapshot_date = as_of), 0)
    FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY symbol) AS as_of FROM private_register) GROUP BY ALL
)
SELECT investor AS national_id, register_kind, symbol, as_of, shares, coalesce(issued_shares, 0) AS issued_shares,
       translate(format('{:,}', shares), '0123456789', '۰۱۲۳۴۵۶۷۸۹') AS shares_text
FROM held LEFT JOIN companies USING (symbol) WHERE investor IS NOT NULL
