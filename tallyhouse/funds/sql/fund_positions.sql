-- The positions of each fund's own account, with their class.
-- uses: position_rows
SELECT c.symbol AS fund, p.*,
       CASE WHEN NOT regexp_matches(p.symbol[:-2], '\p{Nd}') THEN 'stock'
            WHEN regexp_matches(p.symbol, 'اخزا|اراد|افاد') THEN 'government' ELSE 'corporate' END AS asset_class
FROM position_rows p JOIN companies c USING (account) WHERE kind = 'fund'
