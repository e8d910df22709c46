-- Every line with the columns of its order.
SELECT
    order_id, user_id, order_number, order_dow, order_day, order_hour_of_day, order_hour_am_pm,
    days_since_prior_order, reorder_cycle, reorder_tooltip, lines.* EXCLUDE (order_id)
FROM silver_orders
JOIN silver_order_products_prior AS lines USING (order_id)
