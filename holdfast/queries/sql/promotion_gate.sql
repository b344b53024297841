WITH gate AS {{gate}}
SELECT run_id, auc AS new_auc, (SELECT prod_version FROM gate) AS prod_version,
       (SELECT prod_auc FROM gate) AS prod_auc,
       if(auc >= (SELECT prod_auc + 0.005e0 FROM gate), 'promote_model', 'skip_promotion')
           AS decision
FROM {{logged_aucs}}
