-- The register without repeats, with each symbol's newest report date.
SELECT *, max(report_date) OVER (PARTITION BY symbol) AS as_of
FROM (SELECT DISTINCT ON (symbol, report_date, holder) * FROM share_register)
