SELECT
    event_id, event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp,
    concat(
        '{"event_id":', coalesce(to_json(event_id), 'null'),
        ',"event_type":', coalesce(to_json(event_type), 'null'),
        ',"order_id":', coalesce(to_json(order_id), 'null'),
        ',"customer_id":', coalesce(to_json(customer_id), 'null'),
        ',"product_id":', coalesce(to_json(product_id), 'null'),
        ',"quantity":', coalesce(quantity::VARCHAR, 'null'),
        ',"unit_price":', coalesce(unit_price::VARCHAR, 'null'),
        ',"event_timestamp":', coalesce(to_json(event_timestamp), 'null'), '}'
    ) AS msg_value
FROM bronze_events
