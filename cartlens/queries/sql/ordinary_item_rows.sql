SELECT items.* FROM ${parsed_items} AS items, ${price_bounds}
WHERE price BETWEEN lower_bound AND upper_bound
