SELECT * FROM inventory_snapshot
