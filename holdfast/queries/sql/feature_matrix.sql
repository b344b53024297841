SELECT event_id, features, churned FROM {{feature_vectors}} WHERE churned IN (0, 1)
