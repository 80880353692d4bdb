SELECT * FROM minute_revenue WHERE window_end <= (SELECT watermark FROM stream_end)
