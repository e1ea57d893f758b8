SELECT is_merge, count(*) AS rows FROM ({{ml_features}}) AS f GROUP BY is_merge
