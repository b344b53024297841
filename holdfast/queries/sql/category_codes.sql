-- The category codes of a relation named `inputs`.
SELECT event_id, plan, contract_type, payment_method,
       CASE plan WHEN 'Standard' THEN 1 WHEN 'Premium' THEN 2 WHEN 'Enterprise' THEN 3
            ELSE 0 END AS plan_encoded,
       CASE contract_type WHEN 'annual' THEN 1 WHEN 'biennial' THEN 2
            ELSE 0 END AS contract_encoded,
       CASE payment_method WHEN 'bank_transfer' THEN 1 WHEN 'paypal' THEN 2
            WHEN 'direct_debit' THEN 3 ELSE 0 END AS payment_encoded
FROM inputs
