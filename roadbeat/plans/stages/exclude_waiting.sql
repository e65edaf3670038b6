SELECT * FROM departed
