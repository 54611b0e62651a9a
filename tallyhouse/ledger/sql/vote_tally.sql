-- uses: attendee_ballots
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY votes DESC, choice)::INT AS place, choice, votes,
       CASE place WHEN 1 THEN 'elected' WHEN 2 THEN 'alternate' ELSE 'other' END AS outcome
FROM (SELECT symbol, choice, sum(shares)::BIGINT AS votes FROM attendee_ballots WHERE choice IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT symbol, 0, NULL, sum(if(choice IS NULL, shares, 0))::BIGINT, 'void' FROM attendee_ballots GROUP BY symbol
