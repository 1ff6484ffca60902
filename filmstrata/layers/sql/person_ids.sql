SELECT nconst, row_number() OVER (ORDER BY nconst) AS person_id, nconst IN (SELECT nconst FROM people) AS has_profile
FROM (SELECT nconst FROM people UNION SELECT nconst FROM worked_on)
