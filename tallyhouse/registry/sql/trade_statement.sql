-- uses: sided_legs
SELECT symbol, holder,
       row_number() OVER (PARTITION BY symbol, holder ORDER BY trade_date DESC, ticket DESC, side) AS line_no,
       trade_date, ticket, side, bought - sold AS signed_volume, price,
       max(full_name) FILTER (side = 'buy') OVER trade AS buyer_name,
       max(full_name) FILTER (side = 'sell') OVER trade AS seller_name
FROM sided_legs WINDOW trade AS (PARTITION BY symbol, trade_date, ticket)
