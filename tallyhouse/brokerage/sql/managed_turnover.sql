-- uses: fills_ingest
WITH flagged AS (
    SELECT *, account IN (SELECT unnest(managed_accounts).account FROM companies) AS is_managed FROM fills_ingest
)
SELECT trade_date, classes.name AS asset_class,
       sum(if(classes.name IN (f.asset_class, 'total') AND is_managed, net_value, 0))::BIGINT AS managed_value,
       sum(if(classes.name IN (f.asset_class, 'total'), net_value, 0))::BIGINT AS broker_value,
       managed_value / nullif(broker_value, 0) AS managed_ratio
FROM flagged f, unnest(['stock', 'fund', 'bond', 'total']) AS classes(name) GROUP BY 1, 2
