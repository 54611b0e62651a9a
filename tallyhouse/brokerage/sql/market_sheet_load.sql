-- uses: jalali_days
WITH full_sheets AS (
    SELECT * FROM (SELECT DISTINCT * FROM market_watch) QUALIFY count(*) OVER (PARTITION BY sheet_date, fetched_at) > 10
), standing AS (
    SELECT sheet_date, translate(symbol, 'يىك', 'ییک') AS symbol, number AS jalali_date,
           translate(title, 'يىك', 'ییک') AS title, volume, traded_value
    FROM full_sheets JOIN jalali_days ON day = sheet_date
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY sheet_date)
)
SELECT *, contains(title, 'صندوق') AS is_fund,
       regexp_matches(
           title,
           'صکوک|اجاره|مرابحه|گام|گواهی اعتبار مولد|تامین مالی|اسنادخزانه|خرید دین|منفعت|مشارکت|امتیازتسهیلات مسکن'
       ) AS is_bond
FROM standing
