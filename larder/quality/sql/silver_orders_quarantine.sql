-- The order rows that cleaning drops, with the reason.
SELECT *, CASE
    WHEN eval_set IN ('train', 'test') THEN 'other_set'
    WHEN eval_set IS DISTINCT FROM 'prior' THEN 'bad_eval_set'
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN user_id IS NULL THEN 'null_user_id'
END AS reason
FROM raw_orders
WHERE reason IS NOT NULL
