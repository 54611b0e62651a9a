-- uses: position_rows
SELECT c.symbol AS fund, row_number() OVER (PARTITION BY c.symbol ORDER BY volume DESC, p.account) AS place,
       p.account, customer, volume, taken_at
FROM position_rows p JOIN companies c ON p.symbol = c.symbol || '1'
WHERE kind = 'fund' AND is_newest AND p.account IS DISTINCT FROM reserve_account
QUALIFY place <= 20
