SELECT order_column,
       row_number() OVER (PARTITION BY order_column
                          ORDER BY if(order_column = 'record_date', record_date, NULL), entity_id)::INT AS row_no,
       e.* EXCLUDE (last_updated)
FROM entities e, (VALUES ('entity_id'), ('record_date')) o (order_column)
WHERE active_status = 'ACTIVE' AND entity_type = 'COMPANY' AND record_action = 'chg'
QUALIFY row_no <= 100
