-- The bounds of the enclosing statement's amounts(amount). In cents, every step is exact.
SELECT (q1 / 100)::DECIMAL(28, 6) AS q1,
       (q3 / 100)::DECIMAL(28, 6) AS q3,
       ((q1 - 1.5 * (q3 - q1)) / 100)::DECIMAL(28, 6) AS lower_bound,
       ((q3 + 1.5 * (q3 - q1)) / 100)::DECIMAL(28, 6) AS upper_bound
FROM (SELECT quantile_cont((amount * 100)::DOUBLE, 0.25) AS q1,
             quantile_cont((amount * 100)::DOUBLE, 0.75) AS q3
      FROM amounts)
