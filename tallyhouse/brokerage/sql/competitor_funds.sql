-- uses: position_rows
WITH newest AS (
    SELECT c.symbol AS fund, position_date, count(*) AS accounts, sum(market_value)::BIGINT AS market_value
    FROM position_rows p JOIN companies c ON p.symbol = c.symbol || '1' WHERE watched AND ends_day GROUP BY 1, 2
    QUALIFY position_date = max(position_date) OVER (PARTITION BY c.symbol)
)
SELECT row_number() OVER (ORDER BY market_value DESC, fund) AS place, * FROM newest QUALIFY place <= 15
