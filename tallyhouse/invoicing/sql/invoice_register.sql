-- uses: jalali_days
WITH lines AS (
    SELECT invoice_id, unnest(invoice_lines) AS line, generate_subscripts(invoice_lines, 1) AS position FROM invoices
), answered AS (
    SELECT *, try_cast(submit_json AS JSON) AS submission, try_cast(inquiry_json AS JSON) AS inquiry FROM invoices
)
SELECT invoice_id, coalesce(position, 0) AS line_no, title, seller_id, tax_id,
       replace(slashed, '/', '-') AS issued_jalali,
       line.product, line.description, line.gross,
       coalesce(submission ->> '$.uid', '') AS uid,
       coalesce(submission ->> '$.referenceNumber', '') AS reference_number,
       coalesce(inquiry ->> '$.status', '') AS status,
       coalesce(array_to_string([m || chr(10) FOR m IN json_extract_string(inquiry, '$.data.error[*].message')], ''),
           '')
           AS error_text
FROM answered JOIN jalali_days ON day = issued_at::DATE LEFT JOIN lines USING (invoice_id)
