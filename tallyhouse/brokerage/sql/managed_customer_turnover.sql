-- uses: fills_ingest customer_names
WITH managed AS (
    SELECT m.account, min(m.customer) AS listed FROM (SELECT unnest(managed_accounts) AS m FROM companies) GROUP BY 1
)
SELECT trade_date, coalesce(customer, listed, 'unknown') AS customer,
       sum(if(asset_class = 'stock', net_value, 0))::BIGINT AS stock_value,
       sum(if(asset_class = 'fund', net_value, 0))::BIGINT AS fund_value,
       sum(if(asset_class = 'bond', net_value, 0))::BIGINT AS bond_value
FROM fills_ingest JOIN managed USING (account) LEFT JOIN customer_names USING (account) GROUP BY 1, 2
