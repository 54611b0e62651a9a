-- uses: attendee_ballots register_rows
SELECT symbol, party, full_name, shares, (shares::HUGEINT * 100000 // nullif(issued_shares, 0)) / 1000 AS pct, choice,
       EXISTS (
           FROM register_rows r WHERE r.symbol = a.symbol AND report_date = as_of
           AND repeat('0', 10 - length(national_id)) || national_id = repeat('0', 10 - length(party)) || party
       ) AS is_holder
FROM attendee_ballots a LEFT JOIN companies USING (symbol)
