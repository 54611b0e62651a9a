-- Each party's first sign-in, with the choice on their last ballot.
SELECT symbol, party, first(full_name ORDER BY requested_at, request_id) FILTER (kind = 'attend') AS full_name,
       coalesce(first(quantity ORDER BY requested_at, request_id) FILTER (kind = 'attend'), 0) AS shares,
       last(choice ORDER BY requested_at, request_id) FILTER (kind = 'vote') AS choice
FROM ledger_requests WHERE party IS NOT NULL GROUP BY 1, 2 HAVING bool_or(kind = 'attend')
