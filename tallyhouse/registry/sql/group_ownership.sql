-- uses: register_rows
WITH declared AS (
    SELECT DISTINCT symbol, issued_shares, g.group_name, unnest(g.members) AS holder
    FROM (SELECT symbol, issued_shares, unnest(holder_groups) AS g FROM companies)
), members AS (
    SELECT symbol, issued_shares, group_name, 'member' AS row_kind, holder, coalesce(shares, 0) AS shares,
           count(*) OVER (PARTITION BY symbol, holder) > 1 AS overlap
    FROM declared LEFT JOIN (FROM register_rows WHERE report_date = as_of) USING (symbol, holder)
    WHERE group_name IS NOT NULL AND holder IS NOT NULL
)
SELECT symbol, group_name, row_kind, holder, shares::BIGINT AS shares,
       (shares * 10000 // nullif(issued_shares, 0)) / 100 AS pct, overlap
FROM (
    FROM members
    UNION ALL
    SELECT symbol, issued_shares, group_name, 'group', '', sum(shares), bool_or(overlap) FROM members GROUP BY 1, 2, 3
)
