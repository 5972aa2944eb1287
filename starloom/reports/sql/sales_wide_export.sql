SELECT
    date, customer_id, article_id, sales_channel_id, price,
    weekday, week_of_year, month, season, weather_code,
    age_range, active, club_member_status, region_name,
    product_type_name, product_group_name, graphical_appearance_name, colour_group_name
FROM sales
