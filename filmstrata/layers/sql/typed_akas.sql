SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle FROM akas
