WITH RECURSIVE members AS (
    SELECT category_id AS head, category_id FROM category_tree
    UNION
    SELECT head, child.category_id FROM members JOIN category_tree child ON child.parent_id = members.category_id
)
SELECT head AS category_id, category_name, count(DISTINCT members.category_id) AS subtree_size,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM members
JOIN category_tree ON category_tree.category_id = head
LEFT JOIN shop_events ON shop_events.category_id = members.category_id
GROUP BY head, category_name
