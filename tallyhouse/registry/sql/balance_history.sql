-- uses: register_rows
SELECT symbol, holder, report_date, coalesce(shares, 0) AS shares
FROM (SELECT symbol, holder, min(report_date) AS since FROM register_rows GROUP BY ALL)
JOIN (SELECT DISTINCT symbol, report_date FROM register_rows) USING (symbol)
LEFT JOIN register_rows USING (symbol, holder, report_date)
WHERE report_date >= since
