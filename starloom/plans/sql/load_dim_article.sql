SELECT * FROM dim_article
