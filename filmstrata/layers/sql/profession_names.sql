SELECT DISTINCT profession FROM has_profession
