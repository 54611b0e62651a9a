-- uses: register_rows jalali_days
SELECT symbol, holder, report_date AS last_seen,
       translate(full_name, 'يىك', 'ییک') AS full_name,
       translate(father_name, 'يىك', 'ییک') AS father_name,
       translate(issue_place, 'يىك', 'ییک') AS issue_place,
       repeat('0', 10 - length(national_id)) || national_id AS national_id,
       day AS born, report_date = as_of AS is_current, shares AS last_shares,
       if(is_current, shares, 0) AS current_shares
FROM register_rows LEFT JOIN jalali_days ON number::VARCHAR = birth_date
QUALIFY report_date = max(report_date) OVER (PARTITION BY symbol, holder)
