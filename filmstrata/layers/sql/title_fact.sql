SELECT * FROM fact_title_related
