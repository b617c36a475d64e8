SELECT * FROM weather WHERE try(make_date(year, month, day)) BETWEEN DATE '2023-12-25' AND DATE '2024-01-07'
