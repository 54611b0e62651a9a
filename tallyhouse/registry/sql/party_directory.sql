-- uses: trade_legs
SELECT DISTINCT symbol, origin, party_code,
       trim(regexp_replace(translate(full_name, 'يىك', 'ییک'), ' +', ' ', 'g'), ' ') AS full_name
FROM (
    SELECT symbol, 'trades' AS origin, holder AS party_code, full_name FROM trade_legs
    UNION ALL
    SELECT symbol, 'private', coalesce(national_id, ''), full_name FROM private_register
)
