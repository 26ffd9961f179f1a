-- Records landed more than once.
SELECT topic, "partition", "offset", count(*) AS copies, min(ingress_timestamp) AS first_ingress,
       max(ingress_timestamp) AS last_ingress
FROM bronze GROUP BY topic, "partition", "offset" HAVING count(*) > 1
