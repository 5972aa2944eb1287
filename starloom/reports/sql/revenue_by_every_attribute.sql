WITH labelled AS (
    SELECT
        price,
        cents,
        COLUMNS([
            'date', 'weekday', 'week_of_year', 'month', 'season', 'weather_code', 'age_range',
            'active', 'club_member_status', 'region_name', 'product_type_name',
            'product_group_name', 'graphical_appearance_name', 'colour_group_name',
            'sales_channel_id'
        ])::VARCHAR
    FROM sales
), totals AS (
    SELECT
        attribute,
        attribute_value,
        count(*) AS units,
        sum(price) AS revenue,
        sum(cents) AS part,
        sum(sum(cents)) OVER (PARTITION BY attribute) AS whole
    FROM labelled
    UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (price, cents))))
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (part, whole),
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS revenue_pct
FROM totals
