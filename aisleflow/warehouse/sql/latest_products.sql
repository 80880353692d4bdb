SELECT * FROM product_states
