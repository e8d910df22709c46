-- The calendar with the orders of the last 30 days.
SELECT this.*, count(*) AS orders_last_30_days
FROM customer_calendar AS this
JOIN customer_calendar AS recent USING (user_id)
WHERE recent.order_number <= this.order_number AND recent.day_offset > this.day_offset - 30
GROUP BY ALL
