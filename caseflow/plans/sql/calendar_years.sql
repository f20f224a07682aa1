SELECT CAST(range AS INTEGER) AS y FROM range(1950, 2151)
