SELECT * FROM private_register QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY symbol)
