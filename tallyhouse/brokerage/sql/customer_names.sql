SELECT account, first(customer ORDER BY taken_at DESC, customer) AS customer
FROM positions WHERE customer IS NOT NULL GROUP BY account
