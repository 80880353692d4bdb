SELECT * FROM minute_revenue
