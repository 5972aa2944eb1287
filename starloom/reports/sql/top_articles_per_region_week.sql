SELECT
    region_name,
    week_of_year,
    row_number() OVER (
        PARTITION BY region_name, week_of_year ORDER BY sum(price) DESC, article_id
    ) AS place,
    article_id,
    count(*) AS units,
    sum(price) AS revenue
FROM sales
WHERE region_name IS NOT NULL
GROUP BY region_name, week_of_year, article_id
QUALIFY place <= 10
