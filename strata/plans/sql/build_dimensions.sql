-- The industry crosswalk with the source labels of each common name.
WITH n AS (SELECT common_name FROM industries UNION SELECT common_name FROM industry_labels),
l AS (SELECT common_name, list_sort(list(DISTINCT label)) AS labels FROM industry_labels GROUP BY 1)
SELECT n.common_name, i.industry_id, i.code_a, i.code_b, coalesce(l.labels, []::VARCHAR[]) AS labels
FROM n LEFT JOIN industries i USING (common_name) LEFT JOIN l USING (common_name)
