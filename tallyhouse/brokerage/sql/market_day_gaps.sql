-- uses: jalali_days market_sheet_load
SELECT day AS gap_date, slashed AS jalali_date,
       if(day IN (SELECT sheet_date FROM market_watch), 'short', 'absent') AS reason,
       has_fills
FROM (SELECT *, day IN (SELECT ts::DATE FROM fills) AS has_fills FROM jalali_days)
WHERE (has_fills OR is_workday AND DATE '2024-04-06' - day BETWEEN 0 AND 364)
  AND day NOT IN (SELECT sheet_date FROM market_sheet_load)
