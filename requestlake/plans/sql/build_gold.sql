WITH silver AS $build_silver
SELECT * FROM $gold_inventory
