-- table_publish: The published indicator catalog read back.
SELECT * FROM indicator_catalog
