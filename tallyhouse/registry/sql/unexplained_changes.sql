-- What reconcile_register returns once the uploads are in the two tables.
WITH held AS (
    SELECT DISTINCT symbol, report_date, holder, shares FROM share_register
), periods AS (
    SELECT *, lag(report_date) OVER (PARTITION BY symbol ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT symbol, report_date FROM held) QUALIFY previous_date IS NOT NULL
), traded AS (
    SELECT DISTINCT periods.*, trade_date, ticket, buyer, seller, volume FROM periods JOIN trades USING (symbol)
    WHERE trade_date > previous_date AND trade_date <= report_date
), entries AS (
    SELECT periods.*, holder, shares AS closing FROM periods JOIN held USING (symbol, report_date)
    UNION ALL BY NAME
    SELECT periods.*, holder, shares AS opening
    FROM periods JOIN held USING (symbol) WHERE held.report_date = previous_date
    UNION ALL BY NAME SELECT symbol, report_date, previous_date, buyer AS holder, volume AS buy FROM traded
    UNION ALL BY NAME SELECT symbol, report_date, previous_date, seller AS holder, volume AS sell FROM traded
)
SELECT symbol, report_date, holder, previous_date,
       coalesce(sum(opening), 0) AS shares_before, coalesce(sum(buy), 0) AS bought, coalesce(sum(sell), 0) AS sold,
       coalesce(sum(closing), 0) AS shares, shares - shares_before - bought + sold AS unexplained
FROM entries GROUP BY symbol, report_date, holder, previous_date HAVING unexplained <> 0
