SELECT *, max(quote_date) OVER (PARTITION BY symbol) - quote_date AS age
FROM (SELECT DISTINCT symbol, quote_date, close_price FROM fund_quotes WHERE close_price > 0)
