SELECT * FROM ${customer_recommendations} WHERE segment = 'Churned'
