-- How the enclosing statement's amounts(amount) fall around their own bounds.
SELECT max(q1)::DOUBLE AS q1, max(q3)::DOUBLE AS q3,
       max(b.lower_bound)::DOUBLE AS lower_bound, max(b.upper_bound)::DOUBLE AS upper_bound,
       count(*) FILTER (amount < b.lower_bound) AS rows_below,
       count(*) FILTER (amount BETWEEN b.lower_bound AND b.upper_bound) AS rows_kept,
       count(*) FILTER (amount > b.upper_bound) AS rows_above,
       count(*) FILTER (amount IS NULL) AS rows_null
FROM amounts, ${interquartile_bounds} AS b
