SELECT * FROM {{model_inputs}}
WHERE feature IN ('monthly_charges', 'tenure_months', 'num_support_calls_3m', 'nps_score',
                  'email_open_rate', 'engagement_score')
