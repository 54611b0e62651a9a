-- uses: market_sheet_load
SELECT symbol, title,
       CASE WHEN regexp_matches(title, 'بخشی') THEN 'equity'
            WHEN regexp_matches(title, 'املاک|مستغلات|زمین و ساختمان') THEN 'property'
            WHEN regexp_matches(title, 'درسهام') THEN 'equity'
            WHEN regexp_matches(title, 'درآمد ثابت') OR ends_with(title, '-د') THEN 'fixed_income'
            WHEN ends_with(title, '-م') THEN 'equity'
            WHEN regexp_matches(title, '-ثابت') THEN 'fixed_income'
            WHEN ends_with(title, '-س') THEN 'equity'
            WHEN regexp_matches(title, 'صندوق در صندوق') THEN 'fund_of_funds'
            WHEN regexp_matches(title, 'طلا|زعفران') THEN 'commodity'
            WHEN regexp_matches(title, 'جسورانه') THEN 'venture'
            ELSE 'not_fund' END AS fund_type
FROM market_sheet_load
WHERE sheet_date = (SELECT max(sheet_date) FROM market_sheet_load) AND NOT regexp_matches(symbol, '\p{Nd}')
  AND (contains(title, 'صندوق س') OR contains(title, 'ص.س.'))
