SELECT log_offset, event_id, product_id, category, price FROM shop_events WHERE price < 0
