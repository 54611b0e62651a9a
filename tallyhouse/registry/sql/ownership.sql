-- uses: register_rows
SELECT symbol, report_date, holder, full_name, shares,
       row_number() OVER (PARTITION BY symbol, report_date ORDER BY shares DESC, holder) AS size_rank,
       (shares::HUGEINT * 10000 // nullif(sum(shares) OVER (PARTITION BY symbol, report_date), 0)) / 100 AS pct
FROM register_rows
