WITH lines AS (
    SELECT invoice_id, position, l.quantity, l.gross, l.tax_pct, coalesce(l.discount, 0) AS discount,
           coalesce(l.cash, 0) AS cash
    FROM (SELECT invoice_id, unnest(invoice_lines) AS l, generate_subscripts(invoice_lines, 1) AS position
        FROM invoices)
), checked AS (
    SELECT invoice_id,
           CASE WHEN fiscal_id IS NULL THEN 'unknown_seller'
                WHEN sold_at > issued_at THEN 'sold_after_issue'
                WHEN invoice_id NOT IN (SELECT invoice_id FROM lines) OR invoice_id IN (
                    SELECT invoice_id FROM lines WHERE gross IS NULL OR tax_pct IS NULL OR coalesce(quantity, 0) <= 0
                ) THEN 'bad_lines'
                ELSE 'built' END AS status
    FROM invoices LEFT JOIN companies ON symbol = seller_id
), sums AS (
    SELECT invoice_id, sum(l.gross)::BIGINT AS gross, sum(l.discount)::BIGINT AS discount,
           sum(l.gross - l.discount)::BIGINT AS net, sum((l.gross - l.discount) * tax_pct // 100)::BIGINT AS tax,
           net + tax AS total, sum(l.cash)::BIGINT AS cash,
           CASE sum(l.cash) WHEN 0 THEN 2 WHEN net THEN 1 ELSE 3 END AS settlement,
           if(settlement = 2, 0, tax) AS paid_tax,
           (total - sum(l.cash) - paid_tax)::BIGINT AS credit,
           list(l.gross // quantity ORDER BY position) AS unit_prices,
           list(l.cash * tax_pct // 100 ORDER BY position) AS cash_taxes
    FROM lines l JOIN checked USING (invoice_id) WHERE status = 'built' GROUP BY invoice_id
)
SELECT * FROM checked LEFT JOIN sums USING (invoice_id)
