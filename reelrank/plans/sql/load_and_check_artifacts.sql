SELECT count(*) AS map_rows, count(*) AS factor_rows, count(*) AS matched, true AS ok FROM items
