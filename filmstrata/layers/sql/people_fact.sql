SELECT * FROM fact_people_related
