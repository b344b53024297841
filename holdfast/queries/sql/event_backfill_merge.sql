SELECT * FROM {{first_arrivals}} ANTI JOIN raw_customer_events USING (event_id)
