-- The star, stated directly over the staged feeds. `sales` is the fact with all its attributes.
WITH RECURSIVE dim_region AS (
    SELECT region_id::SMALLINT AS region_id, region_name
    FROM (VALUES
        (0, 'Gotland'), (1, 'Stockholm'), (2, 'Södermanland / Östergötland'), (3, 'Jönköping'),
        (4, 'Skåne'), (5, 'Kronoberg / Kalmar'), (6, 'Värmland / Dalarna'),
        (7, 'Gävleborg / Västernorrland'), (8, 'Västerbotten / Norrbotten'), (9, 'Blekinge')
    ) regions(region_id, region_name)
), dim_date AS (
    SELECT
        d::DATE AS date,
        isodow(d)::SMALLINT AS weekday,
        week(d)::SMALLINT AS week_of_year,
        month(d)::SMALLINT AS month,
        ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season,
        (SELECT min(weather_code) FROM stg_weather WHERE day = d::DATE) AS weather_code
    FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY) days(d)
), dim_article AS (
    SELECT
        article_id, product_code, prod_name, product_type_no, product_type_name, product_group_name,
        graphical_appearance_no, graphical_appearance_name, colour_group_code, colour_group_name,
        detail_desc
    FROM stg_articles
    WHERE article_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY article_id
        ORDER BY product_code, prod_name, product_type_no, product_type_name, product_group_name,
            graphical_appearance_no, graphical_appearance_name, colour_group_code,
            colour_group_name, detail_desc
    )
), customer_records AS (
    SELECT *, lower(regexp_replace(postal_code, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')) AS numeral
    FROM (FROM stg_customers UNION ALL BY NAME FROM customer_updates)
    WHERE customer_id <> ''
), clean_customers AS (
    SELECT
        customer_id,
        try_cast(trunc(fn) AS SMALLINT) AS fn,
        try_cast(trunc(active) AS SMALLINT) AS active,
        nullif(club_member_status, '') AS club_member_status,
        nullif(fashion_news_frequency, '') AS fashion_news_frequency,
        CASE WHEN trunc(age) BETWEEN 0 AND 120 THEN trunc(age)::SMALLINT END AS age,
        CASE
            WHEN age IS NULL OR age <= -1 OR age >= 121 THEN 'UNKNOWN'
            WHEN age < 18 THEN '0-17'
            WHEN age < 25 THEN '18-24'
            WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64'
            ELSE '65+'
        END AS age_range,
        nullif(postal_code, '') AS postal_code,
        CASE WHEN regexp_full_match(numeral, '[+-]?(0x_?)?[0-9a-f]+(_[0-9a-f]+)*') THEN
            list_reduce(
                [('0x' || digit)::INT FOR digit IN regexp_extract_all(numeral, '[0-9a-f]')],
                lambda rest, digit: (rest * 16 + digit) % 10
            ) * if(numeral LIKE '-%', 9, 1) % 10
        END::SMALLINT AS region_id,
        update_id,
        sent_at
    FROM customer_records
), dim_customer AS (
    SELECT * EXCLUDE (update_id, sent_at)
    FROM clean_customers
    WHERE update_id IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY fn, active, club_member_status, fashion_news_frequency, age, postal_code
    )
), latest_updates AS (
    SELECT * EXCLUDE (sent_at)
    FROM clean_customers
    WHERE update_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, update_id DESC)
), screened_lines AS NOT MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN t_dat IS NULL THEN 'date_missing'
            WHEN year(t_dat) <> 2019 THEN 'date_outside'
            WHEN coalesce(customer_id, '') = '' THEN 'customer_missing'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'customer_unknown'
            WHEN article_id IS NULL THEN 'article_missing'
            WHEN article_id NOT IN (SELECT article_id FROM dim_article) THEN 'article_unknown'
            WHEN price IS NULL THEN 'price_missing'
            WHEN price < 0 THEN 'price_negative'
            WHEN sales_channel_id IS NULL THEN 'channel_missing'
        END AS reason
    FROM (FROM stg_transactions UNION ALL BY NAME FROM late_transactions)
), screened AS (
    SELECT * EXCLUDE (line_id, sent_at) FROM screened_lines WHERE line_id IS NULL
), late_sales AS (
    SELECT *, t_dat AS date FROM screened_lines WHERE line_id IS NOT NULL AND reason IS NULL
), sales AS (
    SELECT * EXCLUDE (t_dat, reason), (price * 100)::HUGEINT AS cents
    FROM screened
    JOIN dim_date ON date = t_dat
    JOIN dim_article USING (article_id)
    JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_region USING (region_id)
    WHERE reason IS NULL
)
