WITH inputs AS {{snapshot_extract}}
SELECT event_id, charges_per_tenure, total_vs_expected_ratio, logins_per_feature, is_dormant,
       engagement_score, support_distress_score, calls_per_tenure, is_promoter, is_detractor,
       nps_group, is_long_tenure, tenure_bucket, risk_composite
FROM {{signals}}
