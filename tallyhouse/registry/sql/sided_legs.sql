-- The legs with their volume and value under their own side, and 0 under the other.
-- uses: trade_legs
SELECT *, if(side = 'buy', volume, 0) AS bought, if(side = 'sell', volume, 0) AS sold,
       if(side = 'buy', value, 0) AS paid, if(side = 'sell', value, 0) AS received
FROM trade_legs
