SELECT count(*) AS articles_sold_units_2019 FROM sales
