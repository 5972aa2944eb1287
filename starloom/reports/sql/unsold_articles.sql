SELECT
    article_id,
    dim_article.product_group_name,
    if(count(date) = 0, 'never_sold', 'dormant') AS status,
    count(date) AS units,
    coalesce(sum(price), 0) AS revenue,
    max(date) AS last_date
FROM dim_article
LEFT JOIN sales USING (article_id)
GROUP BY ALL
HAVING count(*) FILTER (date >= DATE '2019-10-01') = 0
