-- Each distinct trade as a buy leg and a sell leg.
WITH once AS (SELECT DISTINCT ON (symbol, trade_date, ticket) *, volume::HUGEINT * price AS value FROM trades)
SELECT symbol, trade_date, ticket, volume, price, value, 'buy' AS side, buyer AS holder, buyer_station AS station,
       concat_ws(' ', buyer_first_name, buyer_last_name) AS full_name, buyer_issue_place AS issue_place
FROM once
UNION ALL
SELECT symbol, trade_date, ticket, volume, price, value, 'sell', seller, seller_station,
       concat_ws(' ', seller_first_name, seller_last_name), seller_issue_place
FROM once
