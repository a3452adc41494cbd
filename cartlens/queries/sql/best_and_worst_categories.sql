SELECT 'best' AS ranking, position, category, revenue FROM ${revenue_by_category} WHERE position <= 10
UNION ALL
SELECT 'worst', row_number() OVER (ORDER BY revenue, category)::INT AS place, category, revenue
FROM ${revenue_by_category} QUALIFY place <= 10
